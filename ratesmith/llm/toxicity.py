"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    isnotnull,
    lit,
    octet_length,
    xxhash64,
)

from ratesmith.llm.chain import Marginals, forward_backward
from ratesmith.llm.rows import with_struct_fields
from ratesmith.llm.words import (
    Words,
    distinct,
    encode,
    letters_and_digits,
    mix64,
    iter_text_chunks,
)
from ratesmith.sources.storage import materialized

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SUFFIX_LENGTH = 3

_CUE_RATE_RATIO = 8
_CUE_DOCUMENTS = 2
_EPOCHS = 8
_MIN_STEPS = 200
_LEARNING_RATE = 0.7
_L2_PENALTY = 0.1


class _TokenFeatures(NamedTuple):
    """Each token's text index (``owners``) and vocabulary index (``codes``), and each distinct word's features."""

    owners: np.ndarray
    codes: np.ndarray
    features: np.ndarray


def _extract_token_features(words: Words) -> _TokenFeatures:
    """Build hashed features from each distinct word, its prefixes, its suffix and its length."""
    vocab, codes = encode(words.hashes)
    example_indices = np.zeros(len(vocab), np.intp)
    example_indices[codes] = np.arange(len(codes))
    starts = words.starts[example_indices]
    ends = words.ends[example_indices]
    prefixes = (
        words.hash_symbols(starts, np.minimum(starts + length, ends))
        for length in _PREFIX_LENGTHS
    )
    suffixes = words.hash_symbols(np.maximum(ends - _SUFFIX_LENGTH, starts), ends)
    features = np.column_stack(
        [vocab, *prefixes, suffixes, mix64((ends - starts).astype(np.uint64))]
    )
    return _TokenFeatures(
        words.owners(), codes, features + np.arange(features.shape[1], dtype=np.uint64)
    )


def _calibration_features(
    marginals: Marginals, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Build each text's calibration features: an intercept, log expected toxic word count and log length."""
    expected = np.bincount(text_ids, marginals.marked, num_texts)
    length = np.bincount(text_ids, minlength=num_texts)
    return np.column_stack(
        [np.ones(num_texts), np.log(expected + 0.1), np.log(length / 100 + 1)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF: ``weights`` for the sorted ``features``, ``bias``, ``coupling`` and the score ``calibration``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float = -30.0
    coupling: float = 0.0
    calibration: Sequence[float] = (30.0, 0.0, 0.0)

    def marginals(self, tokens: _TokenFeatures) -> Marginals:
        emissions = np.full(len(tokens.features), self.bias)
        if len(self.features):
            indices = np.minimum(
                np.searchsorted(self.features, tokens.features), len(self.features) - 1
            )
            emissions += (
                self.weights[indices] * (self.features[indices] == tokens.features)
            ).sum(axis=1)
        return forward_backward(emissions[tokens.codes], self.coupling, tokens.owners)

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        words = Words(texts, letters_and_digits)
        tokens = _extract_token_features(words)
        marginals = self.marginals(tokens)
        text_ids = tokens.owners
        prob_any_toxic = -np.expm1(
            -np.bincount(text_ids, marginals.log_partition, len(texts))
        )
        scores = prob_any_toxic * _sigmoid(
            _calibration_features(marginals, text_ids, len(texts)) @ self.calibration
        )

        runs = np.where(marginals.marked >= 0.5, text_ids + 1, 0)
        first_tokens = np.flatnonzero((runs > 0) & (np.diff(runs, prepend=0) != 0))
        last_tokens = np.flatnonzero((runs > 0) & (np.diff(runs, append=0) != 0))
        text_starts = words.text_starts[text_ids[first_tokens]]
        offsets = (
            words.starts[first_tokens] - text_starts,
            words.ends[last_tokens] - text_starts,
        )
        spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
        list_offsets = np.searchsorted(first_tokens, words.bounds).astype(np.int32)
        columns = [
            np.round(np.abs(scores), 9),
            pa.ListArray.from_arrays(list_offsets, spans),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "toxic_spans"])

    def transform(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that a document is toxic, and ``toxic_spans``.

        The score is the probability that any word is toxic, times a logistic function of the expected toxic word
        count and the length. A span covers consecutive words with a toxic probability of at least 0.5, as code point
        offsets with an exclusive end. Texts are never truncated, and each row is scored independently. A text that
        is null, empty or has no words scores 0 and has no spans.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("score double, toxic_spans array<struct<start: long, end: long>>")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.predict(chunk)
                    for chunk in iter_text_chunks(texts)
                ]
            )

        return with_struct_fields(documents, predict(text_col), "score", "toxic_spans")


class _TrainingBatch(NamedTuple):
    """A batch of training texts. ``marks`` holds the word labels: 1 for toxic, 0 for clean and NaN for unknown."""

    tokens: _TokenFeatures
    is_toxic: np.ndarray
    marks: np.ndarray


def _build_training_batches(sample: pa.Table) -> list[_TrainingBatch]:
    batches = []
    rows = iter(sample.select(["is_toxic", "spans"]).to_pylist())
    for chunk in iter_text_chunks(sample["text"].combine_chunks()):
        words, labels = Words(chunk, letters_and_digits), [next(rows) for _ in chunk]
        tags = np.repeat(
            [np.nan if row["is_toxic"] and not row["spans"] else 0.0 for row in labels],
            words.counts,
        )
        for start, end, row in zip(words.text_starts, words.text_starts[1:], labels):
            for span in row["spans"] or ():
                tags[
                    (words.ends > start + span["start"])
                    & (words.starts < min(start + span["end"], end))
                ] = 1
        batches.append(
            _TrainingBatch(
                _extract_token_features(words),
                np.array([row["is_toxic"] for row in labels]),
                tags,
            )
        )
    return batches


def _select_cue_features(
    batches: Sequence[_TrainingBatch],
    feature_indices: Sequence[np.ndarray],
    num_features: int,
) -> np.ndarray:
    """Flag features far more frequent in toxic texts, using a likelihood-ratio test corrected for multiple testing.

    Words are deduplicated by their surrounding trigram so that duplicate texts do not inflate the counts.
    """
    hashes = np.concatenate(
        [batch.tokens.features[batch.tokens.codes, 0] for batch in batches]
    )
    is_first = np.zeros(len(hashes), bool)
    is_first[
        np.unique(
            mix64(mix64(np.roll(hashes, 1)) + hashes) + np.roll(hashes, -1),
            return_index=True,
        )[1]
    ] = True
    dedup_masks = np.split(is_first, np.cumsum([len(batch.marks) for batch in batches]))
    toxic_freq, clean_freq, toxic_doc_freq = np.zeros((3, num_features))
    for ((text_ids, codes, _), is_toxic, _), indices, is_counted in zip(
        batches, feature_indices, dedup_masks
    ):
        in_toxic = is_counted & is_toxic[text_ids]
        in_clean = is_counted & ~is_toxic[text_ids]
        toxic_freq += np.bincount(
            indices[codes[in_toxic]].ravel(), minlength=num_features
        )
        clean_freq += np.bincount(
            indices[codes[in_clean]].ravel(), minlength=num_features
        )
        text_feature_pairs = distinct(
            (indices[codes[in_toxic]] + num_features * text_ids[in_toxic, None]).ravel()
        )
        toxic_doc_freq += np.bincount(
            text_feature_pairs % num_features, minlength=num_features
        )
    if not (toxic_freq.any() and clean_freq.any()):
        return np.zeros(num_features, bool)
    base_rate = toxic_freq.sum() / (toxic_freq.sum() + clean_freq.sum())
    total = np.maximum(toxic_freq + clean_freq, 1)
    log_likelihood_ratio = toxic_freq * np.log(
        np.maximum(toxic_freq, 1) / (base_rate * total)
    )
    log_likelihood_ratio += clean_freq * np.log(
        np.maximum(clean_freq, 1) / ((1 - base_rate) * total)
    )
    is_overrepresented = toxic_freq / base_rate >= _CUE_RATE_RATIO * clean_freq / (
        1 - base_rate
    )
    return (
        is_overrepresented
        & (toxic_doc_freq >= _CUE_DOCUMENTS)
        & (log_likelihood_ratio >= math.log(num_features))
    )


def _fit_crf(batches: Sequence[_TrainingBatch]) -> ToxicityModel:
    """Maximise the conditional likelihood of the word labels using AdaGrad, with an L2 penalty on feature weights."""
    features = distinct(
        np.concatenate([batch.tokens.features.ravel() for batch in batches])
    )
    feature_indices = [
        np.searchsorted(features, batch.tokens.features) for batch in batches
    ]
    is_cue = _select_cue_features(batches, feature_indices, len(features))
    labels = [
        np.where(
            np.isnan(batch.marks),
            is_cue[indices].any(axis=1)[batch.tokens.codes],
            batch.marks,
        )
        for batch, indices in zip(batches, feature_indices)
    ]
    num_toxic = sum(map(np.sum, labels))
    num_tokens = sum(map(len, labels))
    if not num_toxic:
        return ToxicityModel(features[:0], np.zeros(0))

    weights = np.zeros(len(features) + 2)
    grad_sq_sum = np.ones(len(features) + 2)
    weights[-2] = math.log(num_toxic / (num_tokens - num_toxic + 1))
    for step in range(max(_EPOCHS * len(batches), _MIN_STEPS)):
        batch_idx = step % len(batches)
        (text_ids, codes, _), indices, tags = (
            batches[batch_idx].tokens,
            feature_indices[batch_idx],
            labels[batch_idx],
        )
        marginals = forward_backward(
            weights[indices].sum(axis=1)[codes] + weights[-2], weights[-1], text_ids
        )
        errors = np.bincount(codes, marginals.marked - tags, len(indices))
        toxic_transitions = (tags[1:] * tags[:-1])[text_ids[1:] == text_ids[:-1]].sum()
        gradient = np.bincount(
            indices.ravel(), np.repeat(errors, indices.shape[1]), len(weights)
        )
        gradient = gradient + _L2_PENALTY / len(batches) * weights
        gradient[-2:] = errors.sum(), marginals.continued.sum() - toxic_transitions
        grad_sq_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    is_used = np.abs(weights[:-2]) >= 0.01
    return ToxicityModel(
        features[is_used], weights[:-2][is_used], weights[-2], weights[-1]
    )


def _calibrate(
    model: ToxicityModel, batches: Sequence[_TrainingBatch], prior_odds: float
) -> ToxicityModel:
    """Fit a logistic regression of text labels on marginals, and correct the intercept to the full data's odds."""
    inputs = np.vstack(
        [
            _calibration_features(
                model.marginals(b.tokens), b.tokens.owners, len(b.is_toxic)
            )
            for b in batches
        ]
    )
    labels = np.concatenate([batch.is_toxic for batch in batches])
    if labels.all() or not labels.any():
        return model
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(25):
        probs = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(
            len(coefficients)
        )
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (probs - labels) + _L2_PENALTY * coefficients
        )
    coefficients[0] += math.log(prior_odds * (~labels).sum() / labels.sum())
    return replace(model, calibration=tuple(coefficients))


def _take_bounded_sample(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    candidates = (
        labelled.filter(col("bytes") <= max_bytes).orderBy("draw").limit(max_documents)
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("is_toxic").orderBy("draw")
    )
    return candidates.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= max_bytes
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
    key: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    spans: str | None = None,
) -> ToxicityModel:
    """Train on a seeded sample of at most ``max_documents`` untruncated labelled documents and ``max_bytes`` of text.

    A third of each limit is reserved for documents with a positive ``label_col``. ``spans`` optionally names a
    column of ``labels`` with their toxic ``(start, end)`` spans. If a toxic document has no spans, its words are
    labelled toxic when they have a feature that is at least eight times as frequent in toxic documents. All words
    in a clean document are labelled clean.

    Null labels, ids and texts are ignored, as is any text that exceeds its class's share of ``max_bytes``. An id
    with several labels gets the maximum. If the sample has no toxic words, the model scores everything 0.
    """
    null_spans = lit(None).cast("array<struct<start: long, end: long>>")
    doc_labels = (
        labels.filter(isnotnull(label_col))
        .groupBy(col(key).alias("id"))
        .agg(
            F.max(col(label_col).cast("int") > 0).alias("is_toxic"),
            F.max(spans or null_spans).alias("spans"),
        )
    )
    texts = documents.filter(isnotnull(text_col)).select(
        col(key).alias("id"), col(text_col).alias("text")
    )
    sizes = texts.groupBy("id").agg(F.sum(octet_length("text") + 1).alias("bytes"))
    with materialized(
        sizes.join(doc_labels, "id").withColumn("draw", xxhash64(lit(seed), "id"))
    ) as labelled:
        num_toxic, num_clean = labelled.agg(
            count_if("is_toxic"), count_if(~col("is_toxic"))
        ).first()
        sampled = _take_bounded_sample(
            labelled.filter("is_toxic"), max_documents // 3, max_bytes // 3
        ).union(
            _take_bounded_sample(
                labelled.filter("NOT is_toxic"),
                2 * max_documents // 3,
                2 * max_bytes // 3,
            )
        )
        train_table = (
            texts.join(broadcast(sampled), "id")
            .withColumn("order", xxhash64("draw", "text"))
            .toArrow()
        )

    batches = [
        batch
        for batch in _build_training_batches(train_table.sort_by("order"))
        if len(batch.marks)
    ]
    if not batches:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    return _calibrate(_fit_crf(batches), batches, num_toxic / max(num_clean, 1))
