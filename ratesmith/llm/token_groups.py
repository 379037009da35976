"""Bounded groups of similar shingle sets, stored as a token union and a member-by-token bit matrix."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa

from ratesmith.llm.words import distinct

GROUP_COLUMNS = "ids array<long>, copies array<long>, sizes array<long>, tokens array<long>, held binary"
SKETCH_TOKENS = 16

_TOKENS_PER_PRODUCT = 8192
_NO_ROOT_SENTINEL = np.iinfo(np.int64).max


def single_row_batch(values: Mapping[str, object]) -> pa.RecordBatch:
    return pa.record_batch({name: pa.array([value]) for name, value in values.items()})


def fingerprint(tokens: np.ndarray) -> str:
    return hashlib.sha256(tokens).hexdigest()[:32]


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets, with ``held`` as the membership matrix.

    Member ``i`` has ``sizes[i]`` tokens, represents ``copies[i]`` documents and contains ``tokens[held[i]]``.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    held: np.ndarray

    @classmethod
    def of_sets(
        cls, ids: np.ndarray, copies: np.ndarray, token_sets: Sequence[np.ndarray]
    ) -> Self:
        tokens = distinct(np.concatenate(token_sets))
        membership = np.zeros((len(token_sets), len(tokens)), bool)
        for row, token_set in zip(membership, token_sets):
            row[np.searchsorted(tokens, token_set)] = True
        return cls(ids, copies, membership.sum(axis=1), tokens, membership)

    @classmethod
    def merged(cls, groups: Sequence[Self]) -> Self:
        ids, copies = map(
            np.concatenate, zip(*((group.ids, group.copies) for group in groups))
        )
        return cls.of_sets(
            ids, copies, [tokens for group in groups for tokens in group.sets()]
        )

    @classmethod
    def from_arrow(cls, row: pa.StructScalar) -> Self:
        ids, copies, sizes, tokens = (
            row[name].values.to_numpy() for name in ("ids", "copies", "sizes", "tokens")
        )
        bits = np.unpackbits(
            np.frombuffer(row["held"].as_buffer(), np.uint8),
            count=len(ids) * len(tokens),
        )
        return cls(
            ids, copies, sizes, tokens, bits.view(bool).reshape(len(ids), len(tokens))
        )

    def to_row(self) -> Mapping[str, object]:
        return vars(self) | {"held": np.packbits(self.held).tobytes()}

    def sets(self) -> list[np.ndarray]:
        return [self.tokens[row] for row in self.held]

    def of_members(self, rows: np.ndarray) -> Self:
        membership = self.held[rows]
        used = membership.any(axis=0)
        return type(self)(
            self.ids[rows],
            self.copies[rows],
            self.sizes[rows],
            self.tokens[used],
            membership[:, used],
        )

    def core(self) -> np.ndarray:
        """Return the tokens present in more than half of the members."""
        return self.tokens[2 * self.held.sum(axis=0) > len(self.ids)]

    def close_to(self, core: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return a mask of the members guaranteed to match every other set close to ``core``, in any group.

        The intersection of two sets is at least the core minus the tokens either lacks, and their union is at most
        the core plus the tokens either adds. A set is close if it uses at most half the slack the threshold allows.
        """
        overlap = self.held[:, np.isin(self.tokens, core, assume_unique=True)].sum(
            axis=1
        )
        deviation = (len(core) - overlap) * threshold.denominator + (
            self.sizes - overlap
        ) * threshold.numerator
        return 2 * deviation <= len(core) * (
            threshold.denominator - threshold.numerator
        )

    def opened_for(self, columns: np.ndarray, threshold: Fraction) -> Self:
        """Project onto the tokens at ``columns`` and prune members with too few of them to meet the threshold."""
        membership = self.held[:, columns]
        rows = (
            membership.sum(axis=1) * threshold.denominator
            >= self.sizes * threshold.numerator
        )
        return type(self)(
            self.ids[rows],
            self.copies[rows],
            self.sizes[rows],
            self.tokens[columns],
            membership[rows],
        )

    def probes(self, group_counts: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Select probe tokens by prefix filtering, given the number of groups that contain each token.

        Matching sets differ by a bounded number of tokens, so they must share one of their rarest tokens.
        Tokens dropped because no other group has them are the rarest of all and count towards the prefix length.
        """
        order = np.lexsort((self.tokens, group_counts))
        membership = self.held[:, order]
        max_missing = (
            self.sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        prefix_lengths = max_missing + 1 - (self.sizes - membership.sum(axis=1))
        columns = [
            np.flatnonzero(row)[:length]
            for row, length in zip(membership, prefix_lengths)
        ]
        return self.tokens[order[distinct(np.concatenate(columns))]]

    def links_within(self, threshold: Fraction) -> dict[str, np.ndarray]:
        candidates = self.opened_for(
            np.flatnonzero(self.held.sum(axis=0) > 1), threshold
        )
        adjacency = _compute_link_matrix(candidates, candidates, threshold)
        np.fill_diagonal(adjacency, False)
        return _summarise_links(candidates.ids, candidates.copies, adjacency)

    def links_with(self, other: Self, threshold: Fraction) -> dict[str, np.ndarray]:
        """Summarise the links between this group and ``other``.

        Members are pruned by their overlap with the other group's token union, an upper bound on pairwise overlap.
        """
        _, left_columns, right_columns = np.intersect1d(
            self.tokens, other.tokens, True, return_indices=True
        )
        left = self.opened_for(left_columns, threshold)
        right = other.opened_for(right_columns, threshold)
        ids = np.concatenate([left.ids, right.ids])
        num_left = len(left.ids)
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[:num_left, num_left:] = _compute_link_matrix(left, right, threshold)
        return _summarise_links(
            ids, np.concatenate([left.copies, right.copies]), adjacency | adjacency.T
        )


def _compute_link_matrix(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> np.ndarray:
    """Flag member pairs whose exact Jaccard similarity meets the threshold. Both groups must have the same tokens."""
    overlap = np.zeros((len(left.ids), len(right.ids)), np.int64)
    for start in range(0, len(left.tokens), _TOKENS_PER_PRODUCT):
        chunk = slice(start, start + _TOKENS_PER_PRODUCT)
        overlap += (
            left.held[:, chunk].astype(np.float32)
            @ right.held[:, chunk].astype(np.float32).T
        ).astype(np.int64)
    union = left.sizes[:, None] + right.sizes - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def _summarise_links(
    ids: np.ndarray, copies: np.ndarray, adjacency: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce pairs to one row per linked member: its id, the minimum id in its component, and its link count."""
    roots, prev_roots = ids, None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = np.minimum(
            roots,
            np.where(adjacency, roots, _NO_ROOT_SENTINEL).min(
                axis=1, initial=_NO_ROOT_SENTINEL
            ),
        )
    degrees = adjacency @ copies
    return {
        "node": ids[degrees > 0],
        "other": roots[degrees > 0],
        "links": degrees[degrees > 0],
    }
