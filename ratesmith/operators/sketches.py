"""Single-pass approximate weighted quantiles without shuffling input rows. Spark's built-in sketch is unweighted."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_FAN_IN = 128
_BUFFER_ROWS = 1 << 19
_SUMMARY_SCHEMA = "value double, weight double"


def _compress(chunks: Sequence[np.ndarray], points: int) -> np.ndarray:
    """Merge adjacent values into their maximum, changing any cumulative weight by less than ``total / points``."""
    values, weights = np.concatenate(chunks, axis=1)
    order = np.argsort(values)
    values = values[order]
    cum_weights = np.cumsum(weights[order])
    cut_indices = np.searchsorted(
        cum_weights, np.arange(1, points) * (cum_weights[-1] / points)
    )
    bin_ends = np.unique(np.append(cut_indices, len(values) - 1))
    return np.stack([values[bin_ends], np.diff(cum_weights[bin_ends], prepend=0.0)])


def _summarise(
    points: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to a single summary. Each row is compressed at most twice."""
    summaries, buffer = [], []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in buffer) >= _BUFFER_ROWS:
            summaries.append(_compress(buffer, points))
            buffer = []
    if summaries or buffer:
        yield pa.record_batch(
            list(_compress(summaries + buffer, points)), names=["value", "weight"]
        )


def approx_weighted_quantiles(
    df: DataFrame,
    value: str,
    weight: str,
    probabilities: Sequence[float],
    relative_error: float,
) -> list[float]:
    """Return an approximate weighted quantile for each probability, or an empty list if ``df`` is empty.

    The result for ``p`` is an observed value with at least a fraction ``p`` of the total weight at or below it and
    at most ``p + relative_error`` strictly below it. A probability of 1 returns the maximum.

    ``df`` must be materialized, with no nulls and positive weights. Partition summaries are merged by tree aggregation.
    """
    num_partitions = max(df.rdd.getNumPartitions(), 1)
    merge_depth = max(0, math.ceil(math.log(num_partitions, _FAN_IN)) - 1)
    summarise = partial(_summarise, math.ceil(2 * (merge_depth + 1) / relative_error))
    summary_df = df.select(
        col(value).cast("double"), col(weight).cast("double")
    ).mapInArrow(summarise, _SUMMARY_SCHEMA)
    for _ in range(merge_depth):
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        summary_df = summary_df.repartition(num_partitions).mapInArrow(
            summarise, _SUMMARY_SCHEMA
        )

    sketch = summary_df.toArrow().sort_by("value")
    if not sketch.num_rows:
        return []
    values = sketch["value"].to_numpy()
    cum_weights = np.cumsum(sketch["weight"].to_numpy())
    return [
        float(
            values[-1 if p >= 1 else np.searchsorted(cum_weights, p * cum_weights[-1])]
        )
        for p in probabilities
    ]
