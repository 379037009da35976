"""Vectorised text tokenisation and hashing with NumPy, for use inside Arrow tasks."""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps a character to a positive symbol, or to 0 if it is a word delimiter. A line feed must be a delimiter.
Alphabet = Callable[[str], int]

_CHUNK_BYTES = 1 << 18
_BYTES_PER_ROW = 256
_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def between_ascii_spaces(character: str) -> int:
    """Map a character to its symbol, treating ASCII whitespace as a delimiter and lowercasing only A to Z."""
    if character in " \t\n\v\f\r":
        return 0
    return ord(character.lower() if character.isascii() else character) + 1


def letters(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def letters_and_digits(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else 0


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield whole texts, in order, in chunks sized for the CPU cache. Nulls become empty strings."""
    encoded = texts.cast(pa.large_binary())
    chunk_ids = (
        np.cumsum(pc.binary_length(encoded).fill_null(0).to_numpy() + _BYTES_PER_ROW)
        // chunk_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
    ):
        yield [
            (text or b"").decode(errors="replace")
            for text in encoded[start:end].to_pylist()
        ]


def to_symbols(
    texts: Sequence[str], alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per code point of all texts, with a 0 around each text, and the start offset of each text."""
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lookup = np.zeros(code_points.max() + 1, np.uint64)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    lookup[present] = [alphabet(chr(code_point)) for code_point in present]
    return lookup[code_points], np.cumsum([1, *(len(text) + 1 for text in texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values in order of appearance and the indices into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@lru_cache(maxsize=1)
def _get_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``count`` powers of the hash base and of its inverse. Cached, as they cost more than hashing a chunk."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._unwind = _get_hash_powers(max(len(values) + 1, 2 * _CHUNK_BYTES))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unwind[starts])


class Words:
    """Several texts tokenised into one flat word sequence. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts``, ``ends`` and ``text_starts`` are code point offsets into the concatenated texts.
    """

    def __init__(self, texts: Sequence[str], alphabet: Alphabet):
        symbols, self.text_starts = to_symbols(texts, alphabet)
        word_boundaries = np.flatnonzero(np.diff(symbols != 0)) + 1
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hash_symbols = SpanHasher(symbols)
        self.hashes = self.hash_symbols(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingle_sets(self, shingle_size: int) -> Iterator[np.ndarray]:
        """Yield each text's distinct word shingles as sorted 63-bit hashes.

        A non-empty word sequence shorter than ``shingle_size`` forms a single shingle.
        """
        shingle_starts = np.arange(len(self.hashes))
        shingle_ends = np.minimum(
            shingle_starts + shingle_size, np.repeat(self.bounds[1:], self.counts)
        )
        shingles = (SpanHasher(self.hashes)(shingle_starts, shingle_ends) >> 1).view(
            np.int64
        )
        for start, end in pairwise(self.bounds.tolist()):
            yield distinct(
                shingles[start : max(end - shingle_size + 1, min(start + 1, end))]
            )
