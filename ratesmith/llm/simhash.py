"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

import numpy as np

from ratesmith.llm.words import concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class WindowHasher:
    """Computes the SimHash of any window of weighted 64-bit features in constant time, using per-bit prefix sums."""

    def __init__(
        self, features: np.ndarray, weights: np.ndarray, max_window_weight: int
    ):
        # Counters are packed into 64-bit words. Prefix sums may overflow, but the difference over a window cannot.
        self._counter = np.min_scalar_type(max_window_weight)
        bits = (
            np.unpackbits(features.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._counter, copy=False)
        )
        self._votes = np.zeros(
            (len(features) + 1, 8 * self._counter.itemsize), np.uint64
        )
        np.cumsum(
            bits.view(np.uint64) * weights.astype(np.uint64)[:, None],
            axis=0,
            out=self._votes[1:],
        )
        self._weights = np.concatenate([[0], np.cumsum(weights)])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each window's fingerprint, setting the bits that have a strict weighted majority."""
        votes = (
            self._votes.take(ends, axis=0) - self._votes.take(starts, axis=0)
        ).view(self._counter)
        half_weights = ((self._weights[ends] - self._weights[starts]) // 2).astype(
            self._counter
        )
        return np.packbits(votes > half_weights[:, None]).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one of their four blocks.
    Each block's table indexes every fingerprint under all values within that distance, so no match is missed.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.uint16)
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T:
            buckets = (block[:, None] ^ masks).ravel()
            counts = np.bincount(buckets, minlength=_BLOCK_VALUES).astype(np.int32)
            entries = (np.argsort(buckets, kind="stable") // len(masks)).astype(
                np.int32
            )
            self._tables.append(
                (np.cumsum(counts, dtype=np.int32) - counts, counts, entries)
            )

    def within_radius(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and fingerprint indices of all matching pairs. A pair may appear once per block."""
        matches = []
        for block, (starts, counts, entries) in zip(
            probes.view(np.uint16).reshape(-1, _BLOCKS).T, self._tables
        ):
            buckets = block.astype(np.intp)
            hits = np.flatnonzero(counts[buckets])
            lengths = counts[buckets[hits]]
            probe_idx = np.repeat(hits, lengths)
            entry_idx = entries[concat_ranges(starts[buckets[hits]], lengths)]
            is_match = (
                np.bitwise_count(probes[probe_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            matches.append((probe_idx[is_match], entry_idx[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))
