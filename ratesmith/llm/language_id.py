"""Language identification with hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter is embedded as a random +1/-1 vector. A trigram vector is the element-wise product of its letter vectors,
each rotated by its position, and a text vector is the weighted sum of its trigram vectors. A language's prototype is
the same weighted sum over all of its training text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from ratesmith.llm.rows import with_struct_fields
from ratesmith.llm.words import encode, letters, mix64, iter_text_chunks, to_symbols
from ratesmith.sources.storage import materialized

Batches = Iterator[pa.RecordBatch]

UNDETERMINED = "und"

_LETTER_BITS = 21
_TRIGRAMS_PER_PRODUCT = 512
_TRAINING_CHUNK_BYTES = 1 << 20


def _extract_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit-packed trigram centred on each letter and the index of its text. Non-letters are encoded as 0."""
    symbols, text_starts = to_symbols(texts, letters)
    packed = (
        (symbols[:-2] << 2 * _LETTER_BITS)
        | (symbols[1:-1] << _LETTER_BITS)
        | symbols[2:]
    )
    positions = np.flatnonzero(symbols[1:-1])
    counts = np.diff(np.searchsorted(positions, text_starts - 1))
    return packed[positions].view(np.int64), np.repeat(np.arange(len(texts)), counts)


def _dampen_counts(counts: np.ndarray) -> np.ndarray:
    """Apply square-root scaling so frequent trigrams do not dominate. Rounding makes sums order-independent."""
    return np.rint(8 * np.sqrt(counts))


@dataclass(frozen=True)
class LetterEmbeddings:
    """Random letter embeddings, derived from the seed on demand so no lookup table is stored."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 256 or self.dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64 and at least 256")

    def trigram_vectors(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one +1/-1 vector per trigram. The element-wise product is computed as an XOR of packed sign bits."""
        lanes = mix64(
            np.arange(1, self.dimensions // 64 + 1, dtype=np.uint64)
            + (self.seed << 32) % 2**64
        )
        sign_bits = np.zeros((len(trigrams), len(lanes)), np.uint64)
        for position in range(3):
            letter = (trigrams.view(np.uint64) >> position * _LETTER_BITS) & (
                (1 << _LETTER_BITS) - 1
            )
            sign_bits ^= np.roll(mix64(letter[:, None] ^ lanes), position, axis=1)
        return 1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)

    def text_vectors(self, texts: Sequence[str]) -> np.ndarray:
        occurrences, text_indices = _extract_trigrams(texts)
        trigrams, codes = encode(occurrences)
        flat_indices, counts = np.unique(
            codes * len(texts) + text_indices, return_counts=True
        )
        vectors = np.zeros((len(texts), self.dimensions))
        for start in range(0, len(trigrams), _TRIGRAMS_PER_PRODUCT):
            chunk = trigrams[start : start + _TRIGRAMS_PER_PRODUCT]
            chunk_slice = slice(
                *np.searchsorted(
                    flat_indices,
                    [start * len(texts), (start + len(chunk)) * len(texts)],
                )
            )
            weights = np.zeros((len(chunk), len(texts)), np.float32)
            weights.ravel()[flat_indices[chunk_slice] - start * len(texts)] = (
                _dampen_counts(counts[chunk_slice])
            )
            vectors += weights.T @ self.trigram_vectors(chunk).astype(np.float32)
        return vectors


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in pc.unique(batch["language"]):
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_trigrams(batches: Batches) -> Batches:
    for batch in batches:
        for language, rows in _split_by_language(batch):
            for chunk in iter_text_chunks(rows["text"], _TRAINING_CHUNK_BYTES):
                trigrams, counts = np.unique(
                    _extract_trigrams(chunk)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(counts)),
                        "trigram": trigrams,
                        "n": counts,
                    }
                )


def _sum_language_vectors(space: LetterEmbeddings, batches: Batches) -> Batches:
    sums = defaultdict(partial(np.zeros, space.dimensions))
    for batch in batches:
        for language, rows in _split_by_language(batch):
            for start in range(0, len(rows), _TRIGRAMS_PER_PRODUCT):
                chunk = rows.slice(start, _TRIGRAMS_PER_PRODUCT)
                sums[language] += _dampen_counts(
                    chunk["n"].to_numpy()
                ) @ space.trigram_vectors(chunk["trigram"].to_numpy())
    for language, vector in sums.items():
        yield pa.record_batch({"language": [language], "vector": [vector]})


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted model with one unit-norm row of ``prototypes`` per language. ``languages`` is sorted by code point."""

    space: LetterEmbeddings
    languages: Sequence[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Expected upper bound on unknown-script scores: three standard deviations of the cosine of random vectors."""
        return 3 / math.sqrt(self.space.dimensions)

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        vectors = _normalise_rows(self.space.text_vectors(texts))
        fallback = np.where(vectors.any(axis=1), -2.0, 2.0)
        cosines = np.round(vectors @ self.prototypes.T, 12)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.column_stack([cosines, fallback]).argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [labels, cosines.max(axis=1, initial=0.0)], ["lang_pred", "score"]
        )

    def transform(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the most similar language as ``lang_pred`` and its cosine similarity, floored at 0, as ``score``.

        Rows are scored independently and texts are never truncated. Ties resolve to the first language. Null texts
        and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.predict(chunk)
                    for chunk in iter_text_chunks(texts)
                ]
            )

        return with_struct_fields(documents, predict(text), "lang_pred", "score")


def fit_language_profiles(
    documents: DataFrame,
    space: LetterEmbeddings = LetterEmbeddings(),
    *,
    max_model_bytes: int = 256 << 20,
    text: str = "text",
    language: str = "lang",
) -> LanguageProfiles:
    """Fit a prototype for each language from the trigram counts of all its documents.

    Rows with a null language or no letters are ignored, duplicate rows are all counted, and empty input yields a
    model with no languages. Raises ``ValueError`` before collecting the prototypes to the driver if they would
    exceed ``max_model_bytes`` (16,384 languages with the defaults).
    """
    labelled = documents.filter(isnotnull(language)).select(
        col(language).cast("string"), text
    )
    counts = labelled.toDF("language", "text").mapInArrow(
        _count_trigrams, "language string, trigram long, n long"
    )
    totals = counts.groupBy("language", "trigram").agg(F.sum("n").alias("n"))
    partial_sums = totals.mapInArrow(
        partial(_sum_language_vectors, space), "language string, vector array<double>"
    )
    sums = (
        partial_sums.select("language", posexplode("vector"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    vector = sort_array(collect_list(struct("pos", "sum")))["sum"]
    with materialized(
        sums.groupBy("language").agg(vector.alias("vector"))
    ) as language_vectors:
        if language_vectors.count() * space.dimensions * 8 > max_model_bytes:
            raise ValueError(
                f"the column {language} has too many values for prototypes of {max_model_bytes} bytes"
            )
        table = language_vectors.toArrow().sort_by("language")
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .reshape(len(table), space.dimensions)
    )
    return LanguageProfiles(
        space, table["language"].to_pylist(), _normalise_rows(vectors)
    )
