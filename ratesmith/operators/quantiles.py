"""Exact interpolated quantiles and equal-frequency bins for columns of any cardinality.

Spark's ``percentile`` holds every distinct value in one buffer. This module counts values in a distributed
table instead, and collects only the few order statistics adjacent to the requested positions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit

from ratesmith.functions.columns import bin_index, constant_array, quoted
from ratesmith.operators.ordering import Ordering
from ratesmith.schema import require_columns
from ratesmith.sources.storage import ScratchFolder, materialized
from ratesmith.sources.tables import create_small_table

MAX_BINS = 12

# Number of values a task counts per chunk, and number of partial counts merged per task.
_VALUES_PER_CHUNK = 2_000_000
_COUNTS_PER_TASK = 400_000
_COUNTS_SCHEMA = "column_no int, value double, rows bigint"


class Run(NamedTuple):
    """A run of equal values in sorted order, ending at the zero-based position ``end`` (exclusive)."""

    value: float
    end: int


@dataclass(frozen=True)
class Bins:
    """Right-closed bins between ascending ``edges``; the first includes the minimum. Empty if there are no values."""

    edges: tuple[float, ...] = ()
    counts: tuple[int, ...] = ()

    def index_of(self, column: str) -> Column:
        return bin_index(column, self.edges[1:-1])

    def labels(self) -> list[str]:
        """Return labels such as ``(17.999, 25.0]``, with three decimals or as many as keep the edges distinct."""
        if len(set(self.edges)) <= 1:
            return [str(edge) for edge in self.edges[:1]]
        precisions = (
            d
            for d in range(3, 20)
            if len({round(edge, d) for edge in self.edges}) == len(self.edges)
        )
        digits = next(precisions, 20)
        rounded_edges = [
            round(edge, digits)
            for edge in (self.edges[0] - 10**-digits, *self.edges[1:])
        ]
        return [f"({lower}, {upper}]" for lower, upper in pairwise(rounded_edges)]


@dataclass(frozen=True)
class OrderStatistics:
    """A column's value count, distinct count and the runs needed for the requested quantiles."""

    count: int = 0
    distinct: int = 0
    runs: tuple[Run, ...] = ()

    def _run_at(self, position: int) -> Run:
        return next(run for run in self.runs if position < run.end)

    def quantile(self, probability: Fraction) -> float | None:
        """Return the linearly interpolated value at sorted position ``(count - 1) * probability``."""
        if not self.count:
            return None
        position = (self.count - 1) * probability
        low = self._run_at(math.floor(position)).value
        high = self._run_at(math.ceil(position)).value
        if low == high:
            return low
        return min(low + (high - low) * float(position % 1), math.nextafter(high, low))

    def bins(self, steps: int) -> Bins:
        """Build up to ``steps`` quantile bins. Duplicate edges are merged, and a constant column gets one bin."""
        if not self.count:
            return Bins()
        probabilities = [Fraction(step, steps) for step in range(steps + 1)]
        cum_counts = {
            self.quantile(p): self._run_at(math.floor((self.count - 1) * p)).end
            for p in probabilities
        }
        edges = tuple(cum_counts)
        ends = list(cum_counts.values())
        if len(edges) == 1:
            return Bins(edges * 2, (self.count,))
        return Bins(
            edges, tuple(end - start for start, end in pairwise([0, *ends[1:]]))
        )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each column's values in bounded chunks. Each input row is an array, and NaN is treated as null."""

    def count_chunk(arrays: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for column_no, column in enumerate(np.vstack(arrays).T):
            # Adding 0 normalizes -0.0 to 0.0.
            values, freq = np.unique(column + 0.0, return_counts=True)
            counts = pa.record_batch(
                {
                    "column_no": np.full(len(freq), column_no, "i4"),
                    "value": values,
                    "rows": freq,
                }
            )
            yield counts.filter(~np.isnan(values))

    arrays = []
    for batch in batches:
        arrays.append(
            batch.column(0)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
        )
        if sum(array.size for array in arrays) >= _VALUES_PER_CHUNK:
            yield from count_chunk(arrays)
            arrays = []
    if arrays:
        yield from count_chunk(arrays)


@contextmanager
def stored_value_counts(
    frame: DataFrame, columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield a temporary ``(column_no, value, rows)`` table of non-null value counts for the numeric ``columns``.

    A plain aggregation would buffer every distinct value in a partition for all columns at once. Instead, tasks
    count rows in chunks, and the number of partial counts determines how many tasks merge them.
    """
    require_columns(frame, *columns)
    values = F.array(*(col(quoted(name)).cast("double") for name in columns)).cast(
        "array<double>"
    )
    partial_counts = frame.select(values.alias("row")).mapInArrow(
        _partial_counts, _COUNTS_SCHEMA
    )
    with ScratchFolder(frame.sparkSession) as scratch:
        with materialized(partial_counts) as partials:
            repartitioned_df = partials.repartition(
                1 + partials.count() // _COUNTS_PER_TASK, "column_no", "value"
            )
            counts = scratch.store(
                repartitioned_df.groupBy("column_no", "value").agg(
                    F.sum("rows").alias("rows")
                )
            )
        yield counts


def select_order_statistics(
    counts: DataFrame, columns: Sequence[str], steps: Iterable[int]
) -> dict[str, OrderStatistics]:
    """Collect order statistics from ``stored_value_counts`` for the n-quantiles of each n in ``steps``."""
    probabilities = constant_array(
        sorted({step / n for n in steps for step in range(n + 1)}), "double"
    )

    def is_adjacent_to_quantile(start: Column, end: Column, total: Column) -> Column:
        return exists(
            probabilities, lambda p: (p * (total - 1)).between(start - 1, end)
        )

    ordering = Ordering(
        counts.withColumn("values", lit(1)), ["value"], by=["column_no"]
    )
    runs = ordering.rows_crossing(is_adjacent_to_quantile, "rows", "values")
    runs = sorted(
        runs.select(
            "column_no", "total_rows", "total_values", "value", "cum_rows"
        ).collect()
    )
    statistics = dict.fromkeys(columns, OrderStatistics())
    for (column_no, count, distinct), column_runs in groupby(
        runs, key=lambda run: run[:3]
    ):
        statistics[columns[column_no]] = OrderStatistics(
            count, distinct, tuple(Run(*run[3:]) for run in column_runs)
        )
    return statistics


def order_statistics(
    frame: DataFrame, columns: Sequence[str], steps: Iterable[int]
) -> dict[str, OrderStatistics]:
    """Compute ``select_order_statistics`` for all ``columns`` in a single pass over ``frame``."""
    with stored_value_counts(frame, columns) as counts:
        return select_order_statistics(counts, columns, steps)


def learn_bins(
    frame: DataFrame, columns: Sequence[str], max_bins: int = MAX_BINS
) -> dict[str, Bins]:
    """Fit up to ``max_bins`` roughly equal-frequency bins per column, limited by its number of distinct values."""
    if max_bins < 1:
        raise ValueError("max_bins must be at least 1")
    if not columns:
        return {}
    statistics = order_statistics(frame, columns, range(1, max_bins + 1))
    return {
        name: column_stats.bins(min(max_bins, column_stats.distinct))
        for name, column_stats in statistics.items()
    }


def quantile_bins(
    frame: DataFrame, columns: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Return ``learn_bins`` as a DataFrame with one row per column and bin, numbered from 1, including empty bins."""
    rows = (
        (name, bin_number, lower, upper, count)
        for name, bins in learn_bins(frame, columns, max_bins).items()
        for bin_number, ((lower, upper), count) in enumerate(
            zip(pairwise(bins.edges), bins.counts), start=1
        )
    )
    schema = "factor string, bin int, lower_edge double, upper_edge double, policy_count bigint"
    return create_small_table(frame.sparkSession, rows, schema)
