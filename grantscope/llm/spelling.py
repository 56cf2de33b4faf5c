"""Common interface over tokenizer libraries for encoding texts and mapping token ids to their bytes."""

import os
from abc import ABC, abstractmethod
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from grantscope.llm.batches import (
    BoundedCache,
    to_list_array,
    sizes_to_bounds,
    flatten_lists,
    split_fragments,
    is_space,
)
from grantscope.llm.byte_bpe import byte_characters, encode_parts

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialized protobuf for `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides only that field.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
_PROBE_TEXT = " It's  a Trial,\n\twith 1234 naïve 語 \U0010fffd words. "


class FragmentEncoder(ABC):
    """Base encoder that splits texts at boundaries no token can span and caches each distinct fragment's ids."""

    def __init__(self, token_bytes: list[bytes], expected_probe_ids: list[int]):
        self.widths = np.array([len(token) for token in token_bytes], np.int32)
        self._spellings = pa.array(token_bytes, pa.binary())
        self._memo = BoundedCache(self._faithful_ids)
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected_probe_ids]:
            raise ValueError(
                "this tokenizer changes its input, or doesn't split it in the usual way"
            )

    def __len__(self) -> int:
        return len(self.widths)

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return whether the text can be split between each pair of adjacent bytes without changing its tokens."""

    @abstractmethod
    def _ids(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the fragments' concatenated token ids and the token count of each fragment."""

    def _faithful_ids(self, fragments: list[str]) -> pa.ListArray:
        ids, sizes = self._ids(fragments)
        decoded = pc.binary_join(
            to_list_array(self._spellings.take(ids), sizes_to_bounds(sizes)), b""
        )
        return pc.if_else(
            pc.equal(decoded, pa.array(fragments, pa.binary())),
            to_list_array(ids, sizes_to_bounds(sizes)),
            None,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each unmodified text, or null if they don't round-trip to its exact bytes."""
        fragments, fragment_offsets = split_fragments(texts, self.cuts)
        encoded = self._memo(fragments)
        ids, bounds = flatten_lists(encoded)
        is_lossy = (
            np.diff(
                sizes_to_bounds(encoded.is_null().to_numpy(False))[fragment_offsets]
            )
            > 0
        )
        return pa.ListArray.from_arrays(
            pa.array(bounds[fragment_offsets], pa.int32()), ids, mask=pa.array(is_lossy)
        )


class ByteLevelEncoder(FragmentEncoder):
    """Encoder for a byte-level BPE model in `tokenizers` JSON format. Special token strings are treated as plain text."""

    def __init__(self, tokenizer_file: str | os.PathLike):
        original_tokenizer = Tokenizer.from_file(os.fspath(tokenizer_file))
        self._tokenizer = Tokenizer(original_tokenizer.model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_characters())}
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(original_tokenizer.get_vocab_size())
        )
        token_bytes = [
            token.translate(char_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        super().__init__(
            token_bytes,
            original_tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids,
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark pre-tokenizer boundaries: whitespace after a visible character, or non-letter ASCII after a letter."""
        is_visible = (data > 0x20) & (data < 0x7F)
        # These are the UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        return (is_visible[:-1] & is_space(data[1:])) | (
            is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        )

    def _ids(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded_batches = [
            (np.array(encoding.ids, np.int32), sizes)
            for encoding, sizes in encode_parts(self._tokenizer, fragments)
        ]
        return np.concatenate([ids for ids, _ in encoded_batches]), np.concatenate(
            [sizes for _, sizes in encoded_batches]
        )


class SentencePieceEncoder(FragmentEncoder):
    """Encoder for a SentencePiece BPE model. The dummy prefix is disabled, so callers must add any leading space."""

    def __init__(self, model_file: str | os.PathLike):
        original_model = SentencePieceProcessor(model_file=os.fspath(model_file))
        self._model = model = SentencePieceProcessor(
            model_proto=original_model.serialized_model_proto() + _NO_LEADING_SPACE
        )
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for token in token_bytes:
            self._separable[list(token[:-1]), list(token[1:])] = False
        super().__init__(
            token_bytes, original_model.encode(_PROBE_TEXT.removeprefix(" "))
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark boundaries between characters that are never adjacent in any piece, since no merge can join them."""
        return self._separable[data[:-1], data[1:]]

    def _ids(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._model.encode(fragments, num_threads=1) if fragments else []
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )
