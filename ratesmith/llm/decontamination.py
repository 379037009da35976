"""Detect benchmark contamination with SimHash candidate generation and weighted shingle verification.

Benchmark items are bucketed by length. Each bucket uses a sliding window slightly shorter than its items, with a
stride set by that difference, and every offset of an item is indexed. At least one document window therefore falls
entirely inside a quoted item, so a verbatim match is never missed.

An edit can change a fingerprint by any Hamming distance, so a second pass over shared shingles computes an upper
bound on each span's similarity. Every span that could still be the best match is also verified, making the result
exact.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    isnotnull,
    octet_length,
    size,
    sort_array,
    xxhash64,
)

from ratesmith.llm.rows import document_key, with_derived_columns, join_annotations
from ratesmith.llm.simhash import HammingIndex, WindowHasher
from ratesmith.llm.words import (
    SpanHasher,
    Words,
    letters_and_digits,
    concat_ranges,
    iter_text_chunks,
    to_symbols,
)
from ratesmith.operators.ordering import Ordering
from ratesmith.sources.storage import ScratchFolder, materialize

_LEAK_TYPE = "array<struct<item_id: long, similarity: double, start: long, end: long>>"
_LEAK_FIELDS = [
    ("item_id", pa.int64()),
    ("similarity", pa.float64()),
    ("start", pa.int64()),
    ("end", pa.int64()),
]
_MAX_WORD_WEIGHT = 4
_WINDOWS_PER_LOOKUP = 1 << 14
_HITS_PER_SWEEP = 1 << 18
# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    *(
        "CJK",
        "IDEOGRAPHIC",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO",
        "YI ",
    ),
    *("THAI", "LAO", "KHMER", "MYANMAR", "TAI ", "NEW TAI LUE", "JAVANESE", "BALINESE"),
)


@dataclass(frozen=True)
class LeakMatchSettings:
    """Settings for matching document spans against benchmark items.

    radius: maximum Hamming distance between 64-bit window fingerprints for a first-pass candidate.
    similarity: minimum weighted Jaccard similarity between an item and a span of the same length.
    shingle_words: words per shingle. Shingles are weighted by character count, since long words are rare.
    min_item_words: shorter items require an exact match, because any text may resemble them by chance.
    """

    radius: int = 11
    similarity: float = 0.5
    shingle_words: int = 2
    min_item_words: int = 5


class _WindowFingerprints(NamedTuple):
    """Fingerprints for one length bucket. Entry ``i`` is the window at ``offsets[i]`` in item ``items[i]``."""

    width: int
    stride: int
    items: np.ndarray
    offsets: np.ndarray
    index: HammingIndex


def _is_unspaced_script(character: str) -> bool:
    return character.isalnum() and unicodedata.name(character, "").startswith(
        _UNSPACED_SCRIPTS
    )


class _SearchWords(Words):
    """Texts tokenized into alphanumeric words, with each character of an unspaced script as a separate word."""

    def __init__(self, texts: Sequence[str]):
        super().__init__(texts, letters_and_digits)
        if all(text.isascii() for text in texts):
            return
        unspaced = np.flatnonzero(to_symbols(texts, _is_unspaced_script)[0])
        if len(unspaced):
            word_idx = np.searchsorted(self.starts, unspaced, side="right") - 1
            splits = np.union1d(
                unspaced[unspaced > self.starts[word_idx]],
                unspaced[unspaced + 1 < self.ends[word_idx]] + 1,
            )
            self.starts, self.ends = np.union1d(self.starts, splits), np.union1d(
                self.ends, splits
            )
            self.bounds = np.searchsorted(self.starts, self.text_starts)
            self.counts, self.hashes = np.diff(self.bounds), self.hash_symbols(
                self.starts, self.ends
            )


def _bucket_window_length(word_count: int) -> int:
    """Round ``word_count`` down to a bucket length. Lengths start at 1 and grow by about 25%, or at least by 1."""
    length = 1
    while (next_length := length + max(length // 4, 1)) <= word_count:
        length = next_length
    return length


def _build_window_hasher(words: Words, max_width: int) -> WindowHasher:
    """Build a window hasher that down-weights short words, since they are common to all texts."""
    weights = np.minimum((words.ends - words.starts + 1) // 2, _MAX_WORD_WEIGHT)
    return WindowHasher(words.hashes, weights, max_width * _MAX_WORD_WEIGHT)


def _weighted_shingles(
    words: Words, start: int, end: int, width: int
) -> dict[tuple, int]:
    hashes = words.hashes[start:end].tolist()
    lengths = (words.ends[start:end] - words.starts[start:end]).tolist()
    offsets = range(max(len(hashes) - width, 0) + 1)
    return {
        tuple(hashes[offset : offset + width]): sum(lengths[offset : offset + width])
        for offset in offsets
    }


def _similarity(left: dict[tuple, int], right: dict[tuple, int]) -> float:
    overlap = sum(left[shingle] for shingle in left.keys() & right.keys())
    return overlap / (sum(left.values()) + sum(right.values()) - overlap)


class _ShingleIndex:
    """Inverted index for finding spans that contain at least a ``similarity`` fraction of an item's shingle weight.

    This is a necessary condition for a match. An item's most frequent shingles, up to half of the required weight,
    are assumed to occur in every span and are not indexed.
    """

    def __init__(self, words: Words, items: np.ndarray, width: int, similarity: float):
        self._width = width
        self._similarity = similarity
        self._lengths = words.counts
        counts = words.counts[items] - width + 1
        item_idx = np.repeat(items, counts)
        starts = concat_ranges(words.bounds[items], counts)
        cum_chars = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        hashes = SpanHasher(words.hashes)(starts, starts + width)
        weights = cum_chars[starts + width] - cum_chars[starts]
        self._hashes, shingles, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        keys, unique_idx = np.unique(
            shingles * len(words.counts) + item_idx, return_index=True
        )
        item_idx = item_idx[unique_idx]
        shingles = shingles[unique_idx]
        weights = weights[unique_idx]

        self._totals = np.bincount(item_idx, weights)
        order = np.lexsort((weights, -frequencies[shingles], item_idx))
        cum_weights = np.zeros(len(keys))
        cum_weights[order] = (
            np.cumsum(weights[order])
            - (np.cumsum(self._totals) - self._totals)[item_idx[order]]
        )
        is_indexed = cum_weights > self._totals[item_idx] * similarity / 2
        self._granted = np.bincount(item_idx, weights * ~is_indexed)
        self._keys = keys[is_indexed]
        self._weights = weights[is_indexed]
        self._listings = np.bincount(shingles[is_indexed], minlength=len(frequencies))

    def _hits(
        self, words: Words, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shingle id, position and previous position for each occurrence of an indexed shingle.

        Each text's positions start at its entry in ``text_offsets``. A first occurrence has previous position -1.
        """
        counts = np.maximum(words.counts - self._width + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        hashes = SpanHasher(words.hashes)(starts, starts + self._width)
        shingles = np.searchsorted(self._hashes[:-1], hashes)
        hits = np.flatnonzero(
            (self._hashes[shingles] == hashes) & (self._listings[shingles] > 0)
        )
        hits = hits[np.argsort(shingles[hits], kind="stable")]
        shingles = shingles[hits]
        positions = concat_ranges(text_offsets[:-1], counts)[hits]
        return (
            shingles,
            positions,
            np.where(np.diff(shingles, prepend=-1) == 0, np.roll(positions, 1), -1),
        )

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(text_idx, item, start_word, upper_bound)``, with each item's highest similarity bounds first."""
        # Pad before each text so that no span can overlap two texts.
        padding = self._lengths.max()
        num_items = len(self._lengths)
        text_offsets = words.bounds + padding * np.arange(1, len(words.bounds) + 1)
        shingles, positions, prev_positions = self._hits(words, text_offsets)
        num_sweeps = min(
            self._listings[shingles].sum() // _HITS_PER_SWEEP + 1, num_items
        )
        for item_range in pairwise(np.arange(num_sweeps + 1) * num_items // num_sweeps):
            low, high = (
                np.searchsorted(self._keys, shingles * num_items + bound)
                for bound in item_range
            )
            hits = np.repeat(np.arange(len(low)), high - low)
            entries = concat_ranges(low, high - low)
            items = self._keys[entries] % num_items
            weights = self._weights[entries]
            # Count only the first occurrence of a shingle within each span.
            min_starts = np.maximum(
                positions[hits] + self._width - self._lengths[items],
                prev_positions[hits] + 1,
            )
            events = (
                np.concatenate([min_starts, positions[hits] + 1])
                + np.tile(items, 2) * text_offsets[-1]
            )
            order = np.argsort(events)
            overlap, (items, starts) = np.cumsum(
                np.r_[weights, -weights][order]
            ), np.divmod(events[order], text_offsets[-1])
            upper_bounds = (overlap + self._granted[items]) / self._totals[items]
            selected = np.flatnonzero(
                (overlap > 0) & (upper_bounds >= self._similarity)
            )
            selected = selected[np.argsort(-upper_bounds[selected], kind="stable")]
            run_lengths = starts[selected + 1] - starts[selected]
            starts = concat_ranges(starts[selected], run_lengths)
            selected = np.repeat(selected, run_lengths)
            text_idx = np.searchsorted(text_offsets - padding, starts, side="right") - 1
            columns = (
                text_idx,
                items[selected],
                starts - padding * (text_idx + 1),
                upper_bounds[selected],
            )
            yield from zip(*(values.tolist() for values in columns))


class _ItemIndex:
    def __init__(
        self, items: Sequence[tuple[int | None, str]], rule: LeakMatchSettings
    ):
        self._rule = rule
        self._ids = [item_id for item_id, _ in items]
        self._words = _SearchWords([text for _, text in items])
        self._classes = []
        is_long = self._words.counts >= max(rule.min_item_words, 1)
        # Treat a short item as a single shingle so that it can only match in full.
        self._widths = np.where(
            is_long,
            np.minimum(self._words.counts, rule.shingle_words),
            self._words.counts,
        )
        self._sweeps = [
            _ShingleIndex(
                self._words,
                np.flatnonzero(self._widths == width),
                width,
                rule.similarity,
            )
            for width in np.unique(self._widths[self._widths > 0])
        ]
        buckets = defaultdict(list)
        for item in np.flatnonzero(is_long):
            buckets[_bucket_window_length(self._words.counts[item])].append(item)
        self._widest = max(buckets, default=1)
        hasher = _build_window_hasher(self._words, self._widest)
        for length, bucket in buckets.items():
            stride = max(length // 6, 1)
            width = length - stride + 1
            window_counts = self._words.counts[bucket] - width + 1
            item_idx = np.repeat(bucket, window_counts)
            starts = concat_ranges(self._words.bounds[bucket], window_counts)
            index = HammingIndex(hasher(starts, starts + width), rule.radius)
            self._classes.append(
                _WindowFingerprints(
                    width,
                    stride,
                    item_idx,
                    starts - self._words.bounds[item_idx],
                    index,
                )
            )

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text_idx, item, start_word)`` for each candidate match found by SimHash."""
        hasher = _build_window_hasher(words, self._widest)
        for width, stride, items, offsets, index in self._classes:
            window_counts = np.maximum(words.counts - width, 0) // stride + (
                words.counts > 0
            )
            text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
            starts = (
                words.bounds[text_idx]
                + concat_ranges(np.zeros_like(window_counts), window_counts) * stride
            )
            ends = np.minimum(starts + width, words.bounds[text_idx + 1])
            for batch_start in range(0, len(starts), _WINDOWS_PER_LOOKUP):
                batch = slice(batch_start, batch_start + _WINDOWS_PER_LOOKUP)
                window_idx, entry_idx = index.within_radius(
                    hasher(starts[batch], ends[batch])
                )
                columns = (
                    text_idx[batch][window_idx],
                    items[entry_idx],
                    starts[batch][window_idx] - offsets[entry_idx],
                )
                yield from sorted(set(zip(*(values.tolist() for values in columns))))

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the best-matching span of every benchmark item found in each text."""
        words = _SearchWords(texts)
        best_matches = [{} for _ in texts]
        simhash_hits = ((*candidate, 1.0) for candidate in self._candidates(words))
        for text_idx, item, start, upper_bound in chain(
            simhash_hits, *(index.candidates(words) for index in self._sweeps)
        ):
            best_rank = best_matches[text_idx].get(item, (self._rule.similarity,))
            if upper_bound < best_rank[0]:
                continue
            end = min(start + self._words.counts[item], words.bounds[text_idx + 1])
            start = max(start, words.bounds[text_idx])
            width = int(self._widths[item])
            offset = words.text_starts[text_idx]
            item_shingles = _weighted_shingles(
                self._words, *self._words.bounds[item : item + 2], width
            )
            similarity = _similarity(
                item_shingles, _weighted_shingles(words, start, end, width)
            )
            if (
                rank := (
                    similarity,
                    offset - words.starts[start],
                    words.ends[end - 1] - offset,
                )
            ) > best_rank:
                best_matches[text_idx][item] = rank
        return [
            [
                (self._ids[item], rank[0], -rank[1], rank[2])
                for item, rank in matches.items()
            ]
            for matches in best_matches
        ]


def _find_leaks(items: DataFrame, rule: LeakMatchSettings, text: str) -> Column:
    """Return a column of matches against ``items``, which must be small enough to collect.

    Only the items are broadcast. The index is much larger, so each task builds it locally.
    """
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in items.select("id", "text").collect()]
    )

    @arrow_udf(_LEAK_TYPE)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _ItemIndex(broadcast_items.value, rule)
        for texts in batches:
            batch_leaks = [
                leaks
                for chunk in iter_text_chunks(texts)
                for leaks in index.leaks(chunk)
            ]
            yield pa.array(batch_leaks, pa.list_(pa.struct(_LEAK_FIELDS)))

    return find_leaks_udf(text)


def _parts(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split ``items`` into DataFrames that each exceed ``part_bytes`` by at most one item."""
    cumulative = Ordering(materialize(items), ["order"]).running_totals("bytes")
    assigned = materialize(
        cumulative.withColumn(
            "part", floor((col("cum_bytes") - col("bytes")) / part_bytes)
        )
    )
    part_ids = sorted(row.part for row in assigned.select("part").distinct().collect())
    return [assigned.filter(col("part") == part_id) for part_id in part_ids or [0]]


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakMatchSettings = LeakMatchSettings(),
    *,
    part_bytes: int = 1 << 20,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of ``(item_id, similarity, start, end)``, sorted by item id.

    Words are case-insensitive alphanumeric sequences. Each leak reports the span most similar to the item, with ties
    going to the earliest span. Offsets are in code points and ``end`` is exclusive. The benchmark is broadcast in
    parts of about ``part_bytes``. With a single part, documents are not shuffled. Otherwise, each part scans the
    documents once and persists only its leaks, which are joined back in a single join distributed by ``key``.

    In scripts without spaces, such as Chinese or Thai, each character is a word. An item shorter than
    ``rule.min_item_words`` matches wherever its exact word sequence occurs, however common the words are.

    Every span of an item's length is considered, including spans truncated by either end of the text. Texts of any
    length are searched in full, and rows are evaluated independently. Null and empty texts are never flagged, and an
    empty benchmark flags nothing. Items with null text are ignored, repeated items are deduplicated, and item ids
    may be null.
    """
    items = benchmark.select(
        col(item_key).cast("long").alias("id"), col(item_text).alias("text")
    )
    split_columns = {"order": xxhash64("id", "text"), "bytes": octet_length("text") + 8}
    parts = _parts(
        items.filter(isnotnull("text")).distinct().withColumns(split_columns),
        part_bytes,
    )

    def build_output_columns(leaks: Column) -> dict[str, Column]:
        leaks = coalesce(leaks, array().cast(_LEAK_TYPE))
        return {
            "contaminated": size(leaks) > 0,
            "leaks": sort_array(array_distinct(leaks)),
        }

    if len(parts) == 1:
        return with_derived_columns(
            documents, _find_leaks(parts[0], rule, text), build_output_columns
        )
    join_key = document_key(key, text)
    texts = documents.select(join_key, col(text).alias("text"))
    with ScratchFolder(documents.sparkSession) as scratch:
        leak_dfs = (
            texts.select(
                "document", explode(_find_leaks(part, rule, "text")).alias("leak")
            )
            for part in parts
        )
        by_document = reduce(DataFrame.union, map(scratch.store, leak_dfs)).groupBy(
            "document"
        )
        annotations = materialize(by_document.agg(collect_set("leak").alias("leaks")))
    return join_annotations(
        documents,
        join_key,
        annotations,
        lambda annotation: build_output_columns(annotation["leaks"]),
    )
