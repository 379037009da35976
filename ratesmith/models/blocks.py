"""Numeric DataFrames packed into blocks for repeated passes.

An iterative fit reads the same rows many times, and converting them to Arrow costs more than the arithmetic.
Each partition is therefore converted once, into a few cached rows whose cells hold serialised NumPy arrays.
"""

import gc
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, spark_partition_id
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from ratesmith.functions.columns import ColumnOrName
from ratesmith.sources.storage import ScratchFolder
from ratesmith.sources.tables import repartition_small_scan

Block = Mapping[str, np.ndarray]
Batches = Iterator[pa.RecordBatch]
KeyedSums = tuple[np.ndarray, np.ndarray]

BLOCK_ROWS = 30_000

# Keyed sums that cannot exceed this many bytes across all tasks are collected directly, which avoids a shuffle.
FETCHED_BYTES_SETTING = "spark.ratesmith.blocks.maxFetchedBytes"
_MAX_FETCHED_BYTES = 16 << 20
_KEYS_PER_SHARD = 1 << 20

_DTYPES = {
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
}
_GC_FREEZE_THRESHOLD = 40_000
_MALLOC_RETAIN_BYTES = 24 << 20
_MAX_FAN_IN = 64
_MAX_COLLECTED_BYTES = 256 << 20
_BINARY_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def _serialise_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.array([values.tobytes()], pa.binary())
            for name, values in block.items()
        }
    )


def pack_numeric_columns(*columns: ColumnOrName) -> Column:
    """Pack non-null numeric columns into one array of doubles.

    The cost of Spark's Arrow conversion depends more on the number of columns than on the number of values.
    """
    return array(*columns).cast("array<double>")


def unpack_numeric_columns(packed_rows: pa.Array) -> np.ndarray:
    """Convert a batch of ``pack_numeric_columns`` values to a matrix with one row per original column."""
    return packed_rows.flatten().to_numpy().reshape(len(packed_rows), -1).T


def _pack_blocks(
    dtypes: Mapping[str, str], token: uuid.UUID, batches: Batches
) -> Batches:
    def pack_chunks(chunks: list[np.ndarray]) -> pa.RecordBatch:
        return _serialise_block(
            {
                name: values.astype(dtypes[name])
                for name, values in zip(dtypes, np.hstack(chunks))
            }
        )

    chunks = []
    for batch in batches:
        chunks.append(unpack_numeric_columns(batch.column(0)))
        if sum(chunk.shape[1] for chunk in chunks) >= BLOCK_ROWS:
            yield pack_chunks(chunks)
            chunks = []
    if chunks:
        yield pack_chunks(chunks)


def _unpack_blocks(dtypes: Mapping[str, str], batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {
                name: np.frombuffer(batch[name][row].as_buffer(), dtype)
                for name, dtype in dtypes.items()
            }


def _freeze_gc_objects() -> None:
    """Exclude existing objects from garbage collection once their count exceeds the threshold.

    A reused worker scans all its objects after every task, which can take longer than the task itself.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _retain_freed_memory() -> None:
    """Allocate and free a large buffer so that malloc retains freed memory.

    The allocator retains memory in proportion to the largest allocation freed so far. Without this, the temporary
    arrays of every block would be returned to the OS and paged in again.
    """
    np.empty(_MALLOC_RETAIN_BYTES, np.uint8)


def _sum_task(
    dtypes: Mapping[str, str], measure: Callable[[Block], np.ndarray], batches: Batches
) -> Batches:
    _freeze_gc_objects()
    _retain_freed_memory()
    total = None
    for block in _unpack_blocks(dtypes, batches):
        total = measure(block) if total is None else total + measure(block)
    if total is not None:
        yield _serialise_block({"total": total})


def sum_by_key(keys: np.ndarray, values: np.ndarray, key_limit: int) -> KeyedSums:
    """Return the sorted distinct keys and their sums. Memory scales with the number of entries, not ``key_limit``."""
    if key_limit > 8 * len(keys):
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        return unique_keys.astype(np.int64), np.bincount(
            inverse_indices, values
        ).astype(float, copy=False)
    sums = np.bincount(keys, values)
    unique_keys = (sums != 0).nonzero()[0]
    return unique_keys, sums[unique_keys]


def _merge_keyed_sums(partial_sums: Iterable[KeyedSums]) -> KeyedSums:
    """Merge any number of partial sums by key, buffering only a bounded number of entries beyond the result."""

    def merge(chunks: list[KeyedSums]) -> KeyedSums:
        keys, values = map(np.concatenate, zip(*chunks))
        min_key = keys.min() if len(keys) else 0
        keys, sums = sum_by_key(
            keys - min_key, values, keys.max(initial=0) - min_key + 1
        )
        return keys + min_key, sums

    buffer = [(np.zeros(0, np.int64), np.zeros(0))]
    pending_entries = 0
    for partial_sum in partial_sums:
        buffer.append(partial_sum)
        pending_entries += len(partial_sum[0])
        if pending_entries > len(buffer[0][0]) + 4 * _KEYS_PER_SHARD:
            buffer, pending_entries = [merge(buffer)], 0
    return merge(buffer)


def _split_into_shards(shard_size: int, keys: np.ndarray, sums: np.ndarray) -> Batches:
    shards = keys // shard_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(shards, prepend=-1)), len(keys)]
    ):
        yield _serialise_block(
            {"keys": keys[start:end], "sums": sums[start:end]}
        ).append_column("shard", shards[start:][:1])


def _keyed_sum_task(
    dtypes: Mapping[str, str],
    measure: Callable[[Block], KeyedSums],
    shard_size: int,
    batches: Batches,
):
    _freeze_gc_objects()
    _retain_freed_memory()
    return _split_into_shards(
        shard_size, *_merge_keyed_sums(map(measure, _unpack_blocks(dtypes, batches)))
    )


def _reduce_task(
    finish: Callable[[np.ndarray, np.ndarray], Batches], batches: Batches
) -> Batches:
    """Merge each shard's partial sums and pass the result to ``finish``. A shard's rows must be contiguous."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["keys"], batch["sums"])
    )
    for _, group in groupby(rows, itemgetter(0)):
        partials = (
            (np.frombuffer(keys.as_buffer(), np.int64), np.frombuffer(sums.as_buffer()))
            for _, keys, sums in group
        )
        yield from finish(*_merge_keyed_sums(partials))


def _rewrite_task(
    dtypes: Mapping[str, str],
    name: str,
    compute: Callable[[Block], np.ndarray],
    batches: Batches,
):
    return (
        _serialise_block({**block, name: compute(block)})
        for block in _unpack_blocks(dtypes, batches)
    )


def _packed_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, BinaryType()) for name in names])


class Blocks:
    """A cached DataFrame of blocks. Use it as a context manager, which unpersists the cache on exit.

    If an executor is lost, only its own partitions are recomputed.
    """

    def __init__(self, df: DataFrame, spread: bool = False):
        """Pack a DataFrame of non-null numbers that are exactly representable as doubles.

        ``spread`` repartitions a small input so that expensive passes use every core.
        """
        df = repartition_small_scan(df) if spread else df
        self._dtypes = {name: _DTYPES[data_type] for name, data_type in df.dtypes}
        self._scratch, self._widen = None, dict
        # Spark shares one cache among identical plans. A unique token keeps another fit from unpersisting this one.
        pack = partial(_pack_blocks, self._dtypes, uuid.uuid4())
        self._cache(
            df.select(pack_numeric_columns(*df.columns)).mapInArrow(
                pack, _packed_schema(df.columns)
            )
        )

    def _cache(self, packed_df: DataFrame) -> None:
        self._packed = packed_df.persist()
        self._tasks = packed_df.rdd.getNumPartitions()

    def widen(self, add_derived_arrays: Callable[[Block], Block]) -> None:
        """Add derived arrays to each block in later ``total`` calls. Use for arrays cheaper to compute than to cache."""
        self._widen = add_derived_arrays

    def total(self, measure: Callable[[Block], np.ndarray], size: int) -> np.ndarray:
        """Sum ``measure``, which returns a vector of ``size`` doubles, over all blocks.

        Numerous or large partial sums are first combined by tree aggregation, so that only a few are collected.
        """
        schema = _packed_schema(["total"])
        widen = self._widen
        sums_df = self._packed.mapInArrow(
            partial(_sum_task, self._dtypes, lambda block: measure(widen(block))),
            schema,
        )
        fan_in = min(max(_MAX_COLLECTED_BYTES // (8 * size), 2), _MAX_FAN_IN)
        num_partitions = self._tasks
        while num_partitions > fan_in:
            num_partitions = math.ceil(num_partitions / fan_in)
            merge = partial(_sum_task, {"total": "float64"}, itemgetter("total"))
            sums_df = sums_df.repartition(num_partitions).mapInArrow(merge, schema)
        return sum(
            (np.frombuffer(cell.as_buffer()) for cell in sums_df.toArrow()["total"]),
            np.zeros(size),
        )

    def reduce_groups(
        self,
        measure: Callable[[Block], KeyedSums],
        finish: Callable[[np.ndarray, np.ndarray], Batches],
        schema: pa.Schema,
        num_groups: int,
        group_size: int,
    ) -> pa.Table:
        """Sum the sparse ``measure`` by key over all blocks, apply ``finish`` to the sums and collect the result.

        Keys form ``num_groups`` contiguous ranges of ``group_size``. Unless the sums are small, shards of whole groups
        are merged by tree aggregation and finalised on the executors, so that only the result is collected.
        """
        spark = self._packed.sparkSession
        max_fetched_bytes = int(
            spark.conf.get(FETCHED_BYTES_SETTING, str(_MAX_FETCHED_BYTES))
        )
        is_small = 16 * self._tasks * num_groups * group_size <= max_fetched_bytes
        groups_per_shard = (
            num_groups
            if is_small
            else max(min(num_groups // self._tasks, _KEYS_PER_SHARD // group_size), 1)
        )
        num_shards = math.ceil(num_groups / groups_per_shard)
        shard_size = groups_per_shard * group_size

        sums_schema = _packed_schema(["keys", "sums"]).add("shard", LongType())
        sums_df = self._packed.mapInArrow(
            partial(_keyed_sum_task, self._dtypes, measure, shard_size), sums_schema
        )
        if is_small:
            return pa.Table.from_batches(
                _reduce_task(finish, sums_df.toArrow().to_batches()), schema
            )
        num_parts = self._tasks
        while num_parts > _MAX_FAN_IN:
            num_parts = math.ceil(num_parts / _MAX_FAN_IN)
            salted_df = sums_df.withColumn(
                "part", spark_partition_id() % num_parts
            ).repartition(num_shards * num_parts, "shard", "part")
            merge = partial(_reduce_task, partial(_split_into_shards, shard_size))
            sums_df = salted_df.sortWithinPartitions("shard").mapInArrow(
                merge, sums_schema
            )
        by_shard_df = sums_df.repartition(num_shards, "shard").sortWithinPartitions(
            "shard"
        )
        return by_shard_df.mapInArrow(
            partial(_reduce_task, finish), from_arrow_schema(schema)
        ).toArrow()

    def put_column(self, name: str, compute: Callable[[Block], np.ndarray]) -> None:
        """Add or replace an array of doubles in every block. Writes the blocks to storage, truncating their lineage."""
        dtypes = {**self._dtypes, name: "float64"}
        updated_df = self._packed.mapInArrow(
            partial(_rewrite_task, self._dtypes, name, compute), _packed_schema(dtypes)
        )
        scratch = ScratchFolder(updated_df.sparkSession)
        stored_df = scratch.store(updated_df, _BINARY_PARQUET_OPTIONS)
        self._release()
        self._dtypes, self._scratch = dtypes, scratch
        self._cache(stored_df)

    def _release(self) -> None:
        self._packed.unpersist()
        if self._scratch:
            self._scratch.discard()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release()
