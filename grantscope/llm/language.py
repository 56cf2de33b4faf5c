"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random +1/-1 vector. A trigram vector is the element-wise product (binding) of its
letter vectors, each rotated by its distance from the end. A profile is the sum (bundle) of trigram vectors.
A language's prototype is the profile of all its labeled text, and each document is assigned the nearest
prototype by cosine similarity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    to_list_array,
    sizes_to_bounds,
    map_slices,
    mix64,
    make_text_udf,
)
from grantscope.llm.columns import text_or_empty

UNDETERMINED = "und"
DIMENSIONS = 2048
DEFAULT_MAX_LANGUAGES = 2000

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = 0
# Batch sizes that limit memory use.
_SLICE_SIZE = 2**19
_LETTERS_AT_ONCE = 2**20
_GRAMS_AT_ONCE = 2048
_TEXTS_AT_ONCE = 1024


def _to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with words delimited by single boundary markers, and each text's bounds."""
    lowercased = [text.lower() for text in texts]
    code_points = np.frombuffer(
        f" {' '.join(lowercased)} ".encode("utf-32-le"), np.uint32
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup).tolist():
        lookup[code_point] = code_point if chr(code_point).isalpha() else _WORD_BOUNDARY
    letters = lookup[code_points]
    repeated_boundaries = np.flatnonzero(
        (letters[:-1] == _WORD_BOUNDARY) & (letters[1:] == _WORD_BOUNDARY)
    )
    bounds = sizes_to_bounds(np.array([len(text) + 1 for text in lowercased]))
    return np.delete(letters, repeated_boundaries), bounds - np.searchsorted(
        repeated_boundaries, bounds
    )


def build_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom +1/-1 vector per code point. Hashing keeps them identical across tasks for any script."""
    hash_inputs = (code_points.astype(np.uint64)[:, None] << 32) + np.arange(
        1, dimensions + 1, dtype=np.uint64
    )
    return 1 - 2 * (mix64(mix64(hash_inputs)) >> 63).astype(np.int8)


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the vectors of bit-packed trigrams. Signs are stored as bits, so multiplication is XOR."""
    bits = np.zeros((len(trigrams), -(-dimensions // 8)), np.uint8)
    for distance in range(_NGRAM_SIZE):
        letters, inverse = np.unique(
            (trigrams >> distance * _CODE_POINT_BITS) % 2**_CODE_POINT_BITS,
            return_inverse=True,
        )
        bits ^= np.packbits(
            np.roll(build_letter_vectors(letters, dimensions), distance, axis=1) < 0,
            axis=1,
        )[inverse]
    return (1 - 2 * np.unpackbits(bits, axis=1, count=dimensions).view(np.int8)).astype(
        np.float32
    )


def build_text_profiles(
    texts: Sequence[str], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of all words, including word boundaries. Row `i` aggregates the texts in group `i`."""
    letters, bounds = _to_code_points(texts)
    profiles = np.zeros((group_ids.max(initial=-1) + 1, dimensions))
    for start in range(0, len(letters) - _NGRAM_SIZE + 1, _LETTERS_AT_ONCE):
        chunk = letters[start : start + _LETTERS_AT_ONCE + _NGRAM_SIZE - 1].astype(
            np.int64
        )
        groups = np.repeat(
            group_ids, np.diff(bounds.clip(start, start + len(chunk) - _NGRAM_SIZE + 1))
        )
        in_word = chunk[1:-1] != _WORD_BOUNDARY
        trigrams = pa.array(
            (
                chunk[:-2] << 2 * _CODE_POINT_BITS
                | chunk[1:-1] << _CODE_POINT_BITS
                | chunk[2:]
            )[in_word]
        )
        encoded = trigrams.dictionary_encode()
        unique_trigrams = encoded.dictionary.to_numpy()
        bins = np.sort(
            encoded.indices.to_numpy().astype(np.uint32) * len(profiles)
            + groups[in_word].astype(np.uint32)
        )
        for block_start in range(0, len(unique_trigrams), _GRAMS_AT_ONCE):
            block = unique_trigrams[block_start : block_start + _GRAMS_AT_ONCE]
            edges = np.array([block_start, block_start + len(block)], np.uint32) * len(
                profiles
            )
            counts = np.bincount(
                bins[slice(*np.searchsorted(bins, edges))] - edges[0],
                minlength=np.ptp(edges),
            )
            profiles += counts.reshape(len(block), -1).astype(
                np.float32
            ).T @ _encode_trigrams(block, dimensions)
    return profiles


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, and a row of `prototypes` for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language as `lang_pred` and cosine similarity, clipped to [0, 1], as `score`."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _TEXTS_AT_ONCE):
            batch = texts[start : start + _TEXTS_AT_ONCE].to_pylist()
            vectors = build_text_profiles(
                batch, np.arange(len(batch)), self.prototypes.shape[1]
            )
            nonzero_rows = np.flatnonzero(vectors.any(axis=1))
            similarities = (
                _l2_normalize(vectors[nonzero_rows]) @ _l2_normalize(self.prototypes).T
            ).round(9)
            labels[start + nonzero_rows] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[start + nonzero_rows] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    dimensions: int = DIMENSIONS,
    max_languages: int | None = DEFAULT_MAX_LANGUAGES,
) -> LanguageModel:
    """Train one prototype per `lang` from all its texts. Sums are exact, so partitioning doesn't affect the result.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time. The model has
    one vector per label and is collected and broadcast, so a ValueError is raised before training if `lang`
    has more than `max_languages` distinct values, which suggests it is not a language label. Pass None to
    disable this check.
    """

    def sum_profiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoded = batch["lang"].dictionary_encode()
        sums = build_text_profiles(
            batch["text"].to_pylist(), encoded.indices.to_numpy(), dimensions
        ).astype(np.int64)
        vectors = to_list_array(sums.ravel(), np.arange(len(sums) + 1) * dimensions)
        yield pa.record_batch({"lang": encoded.dictionary, "vector": vectors})

    labeled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    if (
        max_languages is not None
        and labeled.select("lang").distinct().count() > max_languages
    ):
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if it is a language label"
        )
    partial_sums = map_slices(labeled, sum_profiles, "lang string, vector array<long>")
    totals = (
        partial_sums.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    table = totals.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = table["total"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    nonzero_rows = np.flatnonzero(prototypes.any(axis=1))
    return LanguageModel(
        tuple(table["lang"].take(nonzero_rows * dimensions).to_pylist()),
        prototypes[nonzero_rows],
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    predict_udf = make_text_udf(
        docs.sparkSession, model.predict, "lang_pred string, score double", _SLICE_SIZE
    )
    return predict_udf(text_or_empty())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including duplicates, using only its text and no shuffle.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all in the model) with a score of at least `min_score`.

    Text in an unseen script scores about 0, plus or minus 1 / sqrt(dimensions). Null texts and texts
    without letters are dropped. If the model has no languages, only those rows are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
    )
