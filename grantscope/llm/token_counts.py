"""Count SentencePiece byte-pair encoding (BPE) tokens by counting merges, without producing token ids."""

import os
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from grantscope.llm.batches import (
    BoundedCache,
    sizes_to_bounds,
    split_fragments,
    make_text_udf,
)
from grantscope.llm.columns import text_or_empty

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_PAIR = -1
_POSITION_BITS = 32


def count_merges(text: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges in `text`, merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Symbols form a doubly linked list indexed by start position. Each heap entry packs a pair into one
    integer, with the rank in the high bits and the left symbol's position in the low bits. An entry is
    skipped as stale if that symbol now starts a different pair.
    """
    length = len(text)
    get_rank = ranks.get
    num_merges = 0
    pair_ranks = array(
        "i", [get_rank(text[pos : pos + 2], _NO_PAIR) for pos in range(length - 1)]
    )
    pair_ranks.append(_NO_PAIR)
    heap = [
        rank << _POSITION_BITS | pos
        for pos, rank in enumerate(pair_ranks)
        if rank != _NO_PAIR
    ]
    heapify(heap)
    next_pos = array("i", range(1, length + 1))
    prev_pos = array("i", range(-1, length))
    while heap:
        rank, left = divmod(heappop(heap), 1 << _POSITION_BITS)
        if pair_ranks[left] != rank:
            continue
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end], pair_ranks[right] = left, _NO_PAIR
        num_merges += 1
        pair_ranks[left] = rank = (
            get_rank(text[left : next_pos[end]], _NO_PAIR) if end < length else _NO_PAIR
        )
        if rank != _NO_PAIR:
            heappush(heap, rank << _POSITION_BITS | left)
        if left:
            prev = prev_pos[left]
            pair_ranks[prev] = rank = get_rank(text[prev:end], _NO_PAIR)
            if rank != _NO_PAIR:
                heappush(heap, rank << _POSITION_BITS | prev)
    return num_merges


class TokenCounter:
    """Count tokens for the model in `model_file`, which must be BPE with byte fallback and no user-defined symbols.

    SentencePiece only provides the vocabulary and normalization. A merge cannot join two characters that are
    never adjacent in a piece, so texts are split at those points and each distinct fragment's count is cached.
    """

    def __init__(self, model_file: str | os.PathLike):
        self._model = model = SentencePieceProcessor(model_file=os.fspath(model_file))
        reserved_checks = (model.is_byte, model.is_control, model.is_unknown)
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece in scores:
            data = np.frombuffer(piece.encode(), np.uint8)
            self._separable[data[:-1], data[1:]] = False
        self._memo = BoundedCache(self._count_fragments)

        sample_text = "".join(list(scores)[::97]) + "\U0010fffd\U0010fffd"
        if self.count(pa.array([sample_text]))[0].as_py() != len(
            model.encode(sample_text)
        ):
            raise ValueError(
                f"{model_file} is not a plain byte-pair model with byte fallback"
            )

    def _symbols(self, fragment: str) -> int:
        """Count the symbols before merging: one per character, or one per byte for out-of-vocabulary characters."""
        if self._alphabet.issuperset(fragment):
            return len(fragment)
        return sum(
            1 if character in self._alphabet else len(character.encode())
            for character in fragment
        )

    def _count_fragments(self, fragments: list[str]) -> pa.Array:
        return pa.array(
            [
                self._symbols(fragment) - count_merges(fragment, self._ranks)
                for fragment in fragments
            ],
            pa.int32(),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        fragments, bounds = split_fragments(
            pa.array(normalized, pa.string()),
            lambda data: self._separable[data[:-1], data[1:]],
        )
        return pa.array(
            np.diff(sizes_to_bounds(self._memo(fragments).to_numpy())[bounds])
        )


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (excluding BOS and EOS) for every row, without a shuffle.

    Null or empty text has zero bytes and tokens, and strings such as `<s>` are treated as ordinary text.
    Duplicate rows and rows with a null id are counted like any other.
    """
    count_udf = make_text_udf(docs.sparkSession, counter.count, "long")
    text = text_or_empty()
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_udf(text).alias("n_tokens"),
    )
