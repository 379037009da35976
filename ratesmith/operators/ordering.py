"""Running totals over a global sort order, without a single-partition sort.

Deciles, Lorenz curves, exact quantiles and ranks are all built on this. Rows are range-partitioned into
buckets, window functions run within each bucket, and a small table of bucket totals provides the offsets
between buckets. Range boundaries use the full sort key, including the tie-breaker, so even a heavily
skewed score or group is spread across buckets.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    equal_null,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)

from ratesmith.functions.columns import ColumnOrName, array_sql, evaluate_once, quoted
from ratesmith.sources.storage import materialize

# Tables with at most this many rows are not range-partitioned: each group is sorted by a single task.
MAX_UNPARTITIONED_ROWS_SETTING = "spark.ratesmith.ordering.maxUncutRows"
_MAX_UNPARTITIONED_ROWS = 50_000

_MAX_BUCKETS = 1 << 16
_SAMPLES_PER_BUCKET = 12
_STEPS_PER_METHOD = 5

Step = Callable[[Column, Column], Column]
IntervalTest = Callable[[Column, Column, Column], Column]

_BUCKET = "_bucket"
_WHOLE_TABLE = "_whole_table"


def top_ranked(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order``, with a leading one-based ``position`` column."""
    keyed_df = df.select(struct(*order).alias("rank_key"), struct("*").alias("row"))
    top_df = (
        keyed_df.orderBy("rank_key")
        .limit(limit)
        .agg(sort_array(collect_list(struct("*"))).alias("rows"))
    )
    return top_df.select(posexplode("rows")).select(
        (col("pos") + 1).alias("position"), "col.row.*"
    )


class RangeBoundaries(NamedTuple):
    """Ascending boundaries (``cuts``) on a sort key. Each has one non-null value per column in ``columns``."""

    columns: Sequence[str]
    cuts: Sequence[Sequence]


def _is_above_boundary(
    ranges: RangeBoundaries, types: Mapping[str, str], stride: int, index_col: str
) -> str:
    """Build a SQL predicate for whether the row's key exceeds the midpoint of search interval ``index_col``."""
    midpoints = ranges.cuts[stride - 1 :: 2 * stride]
    sql = None
    for index, column in reversed(list(enumerate(ranges.columns))):
        candidates = array_sql(
            (midpoint[index] for midpoint in midpoints), types[column.lower()]
        )
        boundary = f"get({candidates}, {index_col})"
        value = quoted(column)
        sql = (
            f"({boundary} < {value} OR {boundary} = {value} AND {sql})"
            if sql
            else f"{boundary} < {value}"
        )
    return sql


def with_range_indices(
    df: DataFrame, boundaries_by_name: Mapping[str, RangeBoundaries]
) -> DataFrame:
    """Add a column per mapping entry with the number of boundaries below the row's key. Nulls sort first.

    Uses a binary search with one projection per step, so generated code stays small with thousands of boundaries.
    """
    input_cols = list(map(quoted, df.columns))
    types = {name.lower(): dtype for name, dtype in df.dtypes}
    df = df.withColumns(dict.fromkeys(boundaries_by_name, lit(0)))
    for step in reversed(
        range(
            max(len(ranges.cuts) for ranges in boundaries_by_name.values()).bit_length()
        )
    ):
        index_exprs = [
            f"if({_is_above_boundary(ranges, types, 1 << step, name)}, ({name} << 1) | 1, {name} << 1) AS {name}"
            for name, ranges in boundaries_by_name.items()
        ]
        # Insert a generator every few steps and after the last one. This starts a new codegen method and stops
        # predicate pushdown from inlining all the steps into a single filter expression.
        if step % _STEPS_PER_METHOD == 0:
            index_exprs = [f"inline(array(struct({', '.join(index_exprs)})))"]
        df = df.selectExpr(*input_cols, *index_exprs)
    return df


def _bucket_count(df: DataFrame, row_count: int) -> int:
    conf = df.sparkSession.conf
    if row_count <= int(
        conf.get(MAX_UNPARTITIONED_ROWS_SETTING, str(_MAX_UNPARTITIONED_ROWS))
    ):
        return 1
    return min(
        math.isqrt(row_count),
        max(1024, 8 * int(conf.get("spark.sql.shuffle.partitions"))),
        _MAX_BUCKETS,
    )


def sample_range_boundaries(
    df: DataFrame,
    key: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    fan_out: int = 1,
) -> list[tuple]:
    """Sample boundaries that split the rows into roughly equal ranges. They affect load balance, never results.

    If ``expand`` produces about ``fan_out`` rows to sort per row of ``df``, it is applied only to the sample.
    """
    row_count = df.count() * fan_out
    num_buckets = _bucket_count(df, row_count)
    if num_buckets <= 1:
        return []
    sample_df = expand(
        df.sample(min(1.0, num_buckets * _SAMPLES_PER_BUCKET / row_count), seed=0)
    )
    sorted_keys = sample_df.agg(sort_array(collect_list(struct(*key))).alias("keys"))
    sql = f"transform(sequence(1L, {num_buckets - 1}L), cut -> get(keys, int(cut * size(keys) div {num_buckets})))"
    # JSON round-trips every key type into an array literal unchanged. Null fields are omitted.
    boundaries = json.loads(
        sorted_keys.select(to_json(expr(sql), {"ignoreNullFields": "true"})).collect()[
            0
        ][0]
    )
    return [
        tuple(boundary.values())
        for boundary in boundaries
        if boundary and len(boundary) == len(key)
    ]


class Ordering:
    """A distributed ascending ordering of ``df`` by ``order``, within each group of the non-null ``by`` columns.

    ``order`` should end in a unique key. ``df`` is scanned several times and must be deterministic, so pass a
    materialized table or a cheap projection of one. Pass ``cuts`` to supply the ``sample_range_boundaries`` of
    ``by`` and ``order`` if the caller can compute them more cheaply.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        cuts: list[tuple] | None = None,
    ):
        self._order, self._by = list(order), list(by)
        self._groups = list(by) or [_WHOLE_TABLE]
        key = [*by, *order]
        cuts = sample_range_boundaries(df, key) if cuts is None else cuts
        self._is_cut = bool(cuts)
        keyed_df = df if by else df.withColumn(_WHOLE_TABLE, evaluate_once(lit(0)))
        if self._is_cut:
            self.rows = with_range_indices(
                keyed_df, {_BUCKET: RangeBoundaries(key, cuts)}
            )
        else:
            self.rows = keyed_df.withColumn(_BUCKET, evaluate_once(lit(0)))

    @property
    def span_key(self) -> list[str]:
        """The columns of ``rows`` that identify a span: the rows of one group in one bucket."""
        return [_BUCKET, *self._groups]

    @property
    def in_span(self) -> WindowSpec:
        """A window over ``rows``, partitioned by span and ordered by the sort key."""
        return Window.partitionBy(*self.span_key).orderBy(*self._order)

    @property
    def across_spans(self) -> WindowSpec:
        """A window over a table with one row per span, partitioned by group and ordered by bucket."""
        return Window.partitionBy(*self._groups).orderBy(_BUCKET)

    def sum_in_span(self, measure: str) -> Column:
        """Return the running total within each span of ``rows``, including the current row."""
        return F.sum(measure).over(
            self.in_span.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def sum_before_span(self, measure: str) -> Column:
        """Return the total of the group's preceding spans. Use on a table with one row per span."""
        preceding_spans = self.across_spans.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(measure).over(preceding_spans), lit(0))

    def running_totals(self, *measures: str) -> DataFrame:
        """Add ``cum_<measure>`` (including the current row) and ``total_<measure>``. Measures must be non-null."""
        if not self._is_cut:
            columns = {
                f"cum_{measure}": self.sum_in_span(measure) for measure in measures
            }
            columns |= {
                f"total_{m}": F.sum(m).over(Window.partitionBy(*self.span_key))
                for m in measures
            }
            return self.rows.withColumns(columns).drop(_BUCKET, _WHOLE_TABLE)
        return self._accumulate(self._spans(measures), measures)

    def rows_crossing(
        self, predicate: IntervalTest, measure: str, *extra_measures: str
    ) -> DataFrame:
        """Return ``running_totals`` for the rows that satisfy ``predicate(start, end, total)``.

        ``start`` and ``end`` are the running totals of ``measure`` before and after the row. If the predicate holds
        for an interval, it must hold for any wider one: spans that fail it are pruned before the shuffle and sort.
        """
        cumulative = col(f"cum_{measure}")
        total = col(f"total_{measure}")
        if self._is_cut:
            spans = self._spans([measure, *extra_measures]).filter(
                predicate(*self._span_interval(measure), total)
            )
            candidates = self._accumulate(spans, [measure, *extra_measures])
        else:
            candidates = self.running_totals(measure, *extra_measures)
        return candidates.filter(
            predicate(cumulative - col(measure), cumulative, total)
        )

    def with_step(self, name: str, weight: str, step_fn: Step) -> DataFrame:
        """Add ``name = step_fn(running total, total)`` for a non-decreasing step function and non-negative ``weight``.

        Spans where the function is constant need no sorting, so only the few where it changes value are shuffled.
        """
        constant_spans, boundary_rows = self._steps(name, weight, step_fn)
        if constant_spans is None:
            return boundary_rows
        constant_rows = self.rows.join(
            constant_spans.select(*self.span_key, name), self.span_key
        )
        return boundary_rows.unionByName(constant_rows.drop(_BUCKET, _WHOLE_TABLE))

    def totals_by_step(
        self, name: str, weight: str, step_fn: Step, measures: Sequence[str]
    ) -> DataFrame:
        """Aggregate ``with_step`` by group and step, reusing the totals of constant spans to save a pass."""
        constant_spans, partials = self._steps(name, weight, step_fn, measures)
        if constant_spans is not None:
            partials = partials.unionByName(constant_spans, allowMissingColumns=True)
        return partials.groupBy(*self._by, name).agg(
            *(F.sum(column).alias(column) for column in (weight, *measures))
        )

    def _steps(
        self, name: str, weight: str, step_fn: Step, measures: Sequence[str] = ()
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return the constant spans (``None`` if unpartitioned) and the rows of all other spans, with step values."""
        cum_col = f"cum_{weight}"
        total_col = f"total_{weight}"
        if self._is_cut:
            spans = self._spans([weight], also_sum=measures)
            first, last = (
                step_fn(bound, col(total_col)) for bound in self._span_interval(weight)
            )
            constant_spans = spans.filter(equal_null(first, last)).withColumn(
                name, last
            )
            df = self._accumulate(
                spans.filter(~equal_null(first, last)).drop(*measures), [weight]
            )
        else:
            constant_spans = None
            df = self.running_totals(weight)
        return constant_spans, df.withColumn(
            name, step_fn(col(cum_col), col(total_col))
        ).drop(cum_col, total_col)

    @staticmethod
    def _span_interval(measure: str) -> tuple[Column, Column]:
        offset = col(f"_before_{measure}")
        return offset, offset + col(measure)

    def _spans(
        self, measures: Sequence[str], also_sum: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize span totals, so all readers see the same sums and Spark can decide whether to broadcast them."""
        sums = self.rows.groupBy(*self.span_key).agg(
            *(F.sum(name).alias(name) for name in (*measures, *also_sum))
        )
        columns = {
            f"_before_{measure}": self.sum_before_span(measure) for measure in measures
        }
        columns |= {
            f"total_{m}": F.sum(m).over(Window.partitionBy(*self._groups))
            for m in measures
        }
        return materialize(sums.withColumns(columns))

    def _accumulate(self, spans: DataFrame, measures: Sequence[str]) -> DataFrame:
        joined_df = self.rows.join(spans.drop(*measures), self.span_key)
        totals = joined_df.withColumns(
            {f"cum_{m}": col(f"_before_{m}") + self.sum_in_span(m) for m in measures}
        )
        return totals.drop(
            _BUCKET, _WHOLE_TABLE, *(f"_before_{measure}" for measure in measures)
        )


def with_position(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a one-based row number in ``order`` and the group's size as ``row_count``. See ``Ordering``."""
    numbered_df = Ordering(df.withColumn("_row", lit(1)), order, by).running_totals(
        "_row"
    )
    return numbered_df.drop("_row").withColumnsRenamed(
        {"cum__row": name, "total__row": "row_count"}
    )
