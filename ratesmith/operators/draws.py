"""Exact-size random sampling that does not depend on row order or partitioning.

Each key gets a seeded hash. A sample of ``size`` rows takes the lowest hashes, so it is fully described by
one cutoff and can be applied without a shuffle. Hashes are uniformly distributed, so the cutoff falls within
a few standard deviations of its expected value and only about ``sqrt(n)`` of ``n`` rows need to be sorted.
"""

import math
import zlib
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, inline, lit, xxhash64

from ratesmith.functions.columns import constant_array
from ratesmith.schema import POLICY_KEY, require_columns

_LOWEST_TICKET = -(1 << 63)
_HIGHEST_TICKET = (1 << 63) - 1


class SampleSpec(NamedTuple):
    """A request to sample ``size`` of the ``population`` rows in one stratum. Strata are numbered from 0."""

    seed: int
    stratum: int
    population: int
    size: int


class SampleResult(NamedTuple):
    """The highest sampled hash (``None`` for an empty sample) and each measure's total over the sampled rows."""

    cutoff: int | None
    totals: Mapping[str, float]


class HashSampler(NamedTuple):
    """Samples rows by a seeded hash (``ticket``) of the ``key`` column.

    ``purpose`` salts the hash, so different purposes give independent samples even with the same seed.
    """

    key: str
    purpose: str

    def ticket(self, seed: int | Column) -> Column:
        return xxhash64(
            lit(seed).cast("bigint") + (zlib.crc32(self.purpose.encode()) << 30),
            self.key,
        )

    def run(
        self,
        df: DataFrame,
        specs: Sequence[SampleSpec],
        stratum: Column | None = None,
        measures: Sequence[str] = (),
        deviations: float = 6.0,
    ) -> dict[SampleSpec, SampleResult]:
        """Compute the cutoffs and totals for all ``specs`` in one pass.

        A spec whose cutoff falls outside ``deviations`` standard deviations is retried with a wider hash range.
        """
        results = {
            spec: SampleResult(None, dict.fromkeys(measures, 0))
            for spec in specs
            if spec.size == 0
        }
        while pending := [spec for spec in dict.fromkeys(specs) if spec not in results]:
            ranges = [_hash_range(spec, deviations) for spec in pending]
            found = self._find_cutoffs(
                df, pending, ranges, lit(0) if stratum is None else stratum, measures
            )
            if not found and set(ranges) == {(_LOWEST_TICKET, _HIGHEST_TICKET)}:
                raise ValueError(f"there are fewer rows than {pending[0]} asks for")
            results |= found
            deviations *= 8
        return results

    def _find_cutoffs(
        self,
        df: DataFrame,
        specs: Sequence[SampleSpec],
        ranges: Sequence[tuple[int, int]],
        stratum: Column,
        measures: Sequence[str],
    ) -> dict[SampleSpec, SampleResult]:
        by_stratum = [[] for _ in range(1 + max(spec.stratum for spec in specs))]
        for index, (spec, (low, high)) in enumerate(zip(specs, ranges)):
            by_stratum[spec.stratum].append(
                {"_draw": index, "_seed": spec.seed, "_low": low, "_high": high}
            )
        entries = constant_array(
            by_stratum,
            "array<struct<_draw: int, _seed: bigint, _low: bigint, _high: bigint>>",
        )
        hashed_df = df.select(
            *dict.fromkeys([self.key, *measures]), inline(get(entries, stratum))
        )
        hashed_df = hashed_df.withColumn("_ticket", self.ticket(col("_seed"))).filter(
            "_ticket <= _high"
        )

        # Hashes below the range are always sampled, so aggregate them into one group before the shuffle.
        grouped_df = hashed_df.groupBy(
            "_draw", expr("if(_ticket >= _low, _ticket, NULL) AS _in_range")
        ).agg(
            F.max("_ticket").alias("_ticket"),
            count("*").alias("_rows"),
            *(F.sum(m).alias(m) for m in measures),
        )
        window = (
            Window.partitionBy("_draw")
            .orderBy("_ticket")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        cumulative_df = grouped_df.withColumns(
            {
                "_size": get(
                    constant_array([spec.size for spec in specs], "bigint"), "_draw"
                ),
                "_taken": F.sum("_rows").over(window),
                **{measure: F.sum(measure).over(window) for measure in measures},
            }
        )
        # Rows with the same key share a hash and are sampled together, even if that exceeds the requested size.
        exceeds_size = (
            "_in_range IS NOT NULL AND _taken - _rows < _size AND _size < _taken"
        )
        cutoff_rows = cumulative_df.filter(
            f"_taken = _size OR ({exceeds_size})"
        ).collect()
        return {
            specs[row["_draw"]]: SampleResult(
                row["_ticket"], {m: row[m] for m in measures}
            )
            for row in cutoff_rows
        }


def _hash_range(spec: SampleSpec, deviations: float) -> tuple[int, int]:
    fraction = spec.size / spec.population
    margin = deviations * (
        math.sqrt(fraction * (1 - fraction) / spec.population) + 1 / spec.population
    )
    low, high = (
        _LOWEST_TICKET + int(bound * (1 << 64))
        for bound in (fraction - margin, fraction + margin)
    )
    return max(low, _LOWEST_TICKET), min(high, _HIGHEST_TICKET)


def assign_folds(
    df: DataFrame, folds: int = 5, seed: int = 42, key: str = POLICY_KEY
) -> DataFrame:
    """Add a random zero-based ``fold``. With unique keys, fold sizes differ by at most 1, larger folds first."""
    require_columns(df, key)
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    row_count = df.count()
    fold_ends = accumulate(
        row_count // folds + (fold < row_count % folds) for fold in range(folds - 1)
    )
    specs = [SampleSpec(seed, 0, row_count, end) for end in fold_ends]
    sampler = HashSampler(key, "folds")
    results = sampler.run(df, specs)
    key_hash = sampler.ticket(seed)
    return df.withColumn(
        "fold", sum((key_hash > results[spec].cutoff).cast("int") for spec in specs)
    )


def sample_exactly(df: DataFrame, size: int, key: str, seed: int = 42) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or all rows if there are fewer. Assumes unique keys."""
    row_count = df.count()
    spec = SampleSpec(seed, 0, row_count, min(size, row_count))
    sampler = HashSampler(key, "sample")
    return df.filter(sampler.ticket(seed) <= sampler.run(df, [spec])[spec].cutoff)
