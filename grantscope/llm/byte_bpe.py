"""Byte-level byte-pair encoding (BPE) and lossless decoding of Arrow batches, using the tokenizers library."""

import base64
import os
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer, models, pre_tokenizers

from grantscope.llm.batches import (
    BoundedCache,
    to_list_array,
    sizes_to_bounds,
    broadcast_model,
    flatten_lists,
    split_fragments,
    select_id_and_text,
    is_space,
    map_slices,
    to_utf8_bytes,
)

_PARTS_PER_CALL = 256
_IDS_PER_BATCH = 2**19


def byte_characters() -> list[str]:
    """Return the byte-to-Unicode table. Visible characters map to themselves, others to code points from U+0100."""
    unused_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def encode_parts(
    tokenizer: Tokenizer, fragments: list[str]
) -> Iterator[tuple[Encoding, np.ndarray]]:
    """Encode strings independently, in batches. Yield each batch's encoding and the token count per string."""
    for start in range(0, max(len(fragments), 1), _PARTS_PER_CALL):
        batch = fragments[start : start + _PARTS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        yield encoding, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag positions where the pre-tokenizer regex always splits: visible ASCII followed by whitespace."""
    is_visible = (data > 0x20) & (data < 0x7F)
    return is_visible[:-1] & is_space(data[1:])


class ByteCodec:
    """A BPE codec loaded from a file of base64 tokens and ranks, with the standard split regex and no special tokens.

    The tokenizers library operates on characters, so bytes are mapped through `byte_characters`. Any two
    tokens whose concatenation is also a token form a merge rule with that token's rank.
    """

    def __init__(self, ranks_file: str | os.PathLike):
        with open(ranks_file, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(bytes.strip, lines))
            }
        byte_to_char = byte_characters()
        sorted_tokens = sorted(ranks, key=ranks.get)
        vocabulary = {
            token.decode("latin-1").translate(byte_to_char): ranks[token]
            for token in sorted_tokens
        }
        candidate_pairs = (
            (token[:i], token[i:]) for token in vocabulary for i in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in candidate_pairs
            if left in vocabulary and right in vocabulary
        ]
        self._tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        self._memo = BoundedCache(self._encode_fragments)

        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_char)}
        tokens = map(self._tokenizer.id_to_token, range(max(ranks.values()) + 2))
        # The last entry is not a real token; it is the fallback for unknown ids.
        unk = "\N{REPLACEMENT CHARACTER}".encode()
        self._bytes = pa.array(
            [
                token.translate(char_to_byte).encode("latin-1") if token else unk
                for token in tokens
            ]
        )

    def _encode_fragments(self, fragments: list[str]) -> pa.Array:
        """Encode each fragment as a flattened list of (id, start, end) triples, one per token."""
        tokens, sizes = [], []
        for encoding, counts in encode_parts(self._tokenizer, fragments):
            offsets = np.fromiter(
                chain.from_iterable(encoding.offsets), np.int32
            ).reshape(-1, 2)
            tokens.append(
                np.column_stack([np.array(encoding.ids, np.int32), offsets]).ravel()
            )
            sizes.append(3 * counts)
        return to_list_array(
            np.concatenate(tokens), sizes_to_bounds(np.concatenate(sizes))
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.ListArray]:
        """Return the token `ids` of each text, with their `starts` and `ends` as code point offsets.

        When a character is split across tokens, each token's offsets cover the whole character.
        """
        fragments, text_bounds = split_fragments(texts, _safe_split_points)
        values, fragment_bounds = flatten_lists(self._memo(fragments))
        (ids, starts, ends), fragment_bounds = (
            values.to_numpy().reshape(-1, 3).T,
            fragment_bounds // 3,
        )
        char_offsets = sizes_to_bounds(pc.utf8_length(fragments).to_numpy())
        offsets_in_text = char_offsets[:-1] - np.repeat(
            char_offsets[text_bounds[:-1]], np.diff(text_bounds)
        )
        shift = np.repeat(offsets_in_text.astype(np.int32), np.diff(fragment_bounds))
        columns = {"ids": ids.copy(), "starts": starts + shift, "ends": ends + shift}
        return {
            name: to_list_array(items, fragment_bounds[text_bounds])
            for name, items in columns.items()
        }

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return only the token ids of each text."""
        return self.encode(texts)["ids"]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null or unknown ids decode to the replacement character."""
        items, bounds = flatten_lists(ids)
        flat_ids = items.fill_null(-1).to_numpy()
        unk_id = len(self._bytes) - 1
        data, offsets = to_utf8_bytes(
            self._bytes.take(
                np.where(flat_ids < 0, unk_id, np.minimum(flat_ids, unk_id))
            )
        )
        buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(
            pa.binary()
        )


def encode_documents(docs: DataFrame, codec: ByteCodec) -> DataFrame:
    """Tokenize each row without a shuffle, returning `doc_id` and the token `ids`, `starts` and `ends`.

    Null or empty text produces no tokens, and special token strings are treated as ordinary text.
    Duplicate rows and rows with a null id are encoded like any other.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **broadcast_codec.value.encode(batch["text"])}
        )

    return map_slices(
        select_id_and_text(docs),
        encode,
        "doc_id long, ids array<int>, starts array<int>, ends array<int>",
    )


def decode_documents(encoded_df: DataFrame, codec: ByteCodec) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id`, `bytes` and `text`. A null `ids` array decodes to empty values.

    Bytes are concatenated before UTF-8 decoding, so characters that span tokens are restored intact.
    If the ids start or end mid-character, `text` contains a replacement character and `bytes` stays exact.
    """
    broadcast_codec = broadcast_model(encoded_df.sparkSession, codec)

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data = broadcast_codec.value.decode(batch["ids"])
        texts = pa.array(
            [item.decode(errors="replace") for item in data.to_pylist()], pa.string()
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "bytes": data, "text": texts})

    ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    return map_slices(
        ids_df,
        decode,
        "doc_id long, bytes binary, text string",
        by="ids",
        size=_IDS_PER_BATCH,
    )
