"""Merge-on-read upserts on plain Parquet: batches write only changed rows, and reads return the latest row per key."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, max_by, pmod, struct
from pyspark.sql.types import StructType

from ratesmith.sources.bucketed import read_bucketed, write_bucketed
from ratesmith.sources.storage import (
    join_path,
    list_names,
    read_manifest,
    write_manifest,
    write_table,
)
from ratesmith.sources.tables import create_small_table

# The SQL hash function Spark uses to assign rows to shuffle partitions.
SHUFFLE_HASH = "hash"

_PREFIX = "version-"
_BUCKET = "key_bucket"
_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Maps each bucket's directory name to the tables that contain its live rows, oldest first.
Layout = Mapping[str, Sequence[str]]


class _BucketSpec(NamedTuple):
    """A table's bucketing configuration. The defaults apply to fields missing from the manifest."""

    buckets: int
    hash_function: str = "xxhash64"
    is_clustered: bool = False


def _version_name(version: int) -> str:
    return f"{_PREFIX}{version:012d}"


def consume_batch(batch_df: DataFrame) -> None:
    """Run a replayed micro-batch through the noop sink. Stateful operators commit only when the batch is consumed."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so a task sorts by bucket only if it encounters a second bucket.

    An existing session setting takes precedence.
    """
    if spark.conf.get(_OPEN_WRITERS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_WRITERS_SETTING, "2")
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_WRITERS_SETTING)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with one directory per version. Writing a version's manifest commits it.

    Rows are hash-bucketed by key, so a batch reads and rewrites only the affected buckets. The bucket count is fixed
    by the first version: ``buckets`` if set, otherwise the number of shuffle partitions. A bucket is compacted once it
    has more than ``max_changes`` deltas. The caller is responsible for expiring files not listed in the latest manifest.

    The first version also fixes ``hash_function``. Use ``SHUFFLE_HASH`` for input that is already shuffled by key:
    each task then holds one bucket and writes one file, whereas with another hash it would write to every bucket.
    With ``is_clustered``, the table uses that hash and exposes its bucketing to Spark, so key joins do not shuffle it.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    schema: StructType
    max_changes: int = 24
    buckets: int | None = None
    hash_function: str = "xxhash64"
    is_clustered: bool = False

    def has_version(self, version: int) -> bool:
        return (
            read_manifest(self.spark, join_path(self.folder, _version_name(version)))
            is not None
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot. If ``keys`` is given, prune to their buckets; other keys may still be returned."""
        spec, layout = self._newest_layout()
        if keys is not None:
            key_buckets = {
                f"{_BUCKET}={bucket_id}"
                for (bucket_id,) in keys.select(self._bucket(spec)).distinct().collect()
            }
            layout = {
                bucket: tables
                for bucket, tables in layout.items()
                if bucket in key_buckets
            }
        if not layout:
            return create_small_table(self.spark, [], self.schema)
        base, *deltas = self._layers(layout, spec)
        if keys is not None and deltas and spec.is_clustered:
            # Spark loses the bucketing information when the layers are unioned, so filter the base layer first.
            base = base.join(keys.select(*self.key).distinct(), list(self.key), "semi")
        return self._newest_rows([base, *deltas])

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert complete rows, one per key, as a new ``version``, which must be higher than all earlier ones.

        Replaying a committed version leaves the table unchanged.
        """
        if self.has_version(version):
            consume_batch(df)
            return
        (spec, layout), name = self._newest_layout(), _version_name(version)
        for bucket in self._write(df, name, "changes", spec):
            layout[bucket] = [*layout.get(bucket, ()), join_path(name, "changes")]
        if to_compact := {
            bucket: tables
            for bucket, tables in layout.items()
            if len(tables) > 1 + self.max_changes
        }:
            compacted = self._write(
                self._fold(self._layers(to_compact, spec)), name, "merged", spec
            )
            layout |= dict.fromkeys(compacted, [join_path(name, "merged")])
        write_manifest(
            self.spark,
            join_path(self.folder, name),
            {**spec._asdict(), "layout": layout},
        )

    def _typed_key(self) -> dict[str, Column]:
        """Cast the key columns to their schema types, because hash values depend on the data type."""
        return {name: col(name).cast(self.schema[name].dataType) for name in self.key}

    def _bucket(self, spec: _BucketSpec) -> Column:
        key_columns = self._typed_key().values()
        return pmod(
            call_function(spec.hash_function, *key_columns), lit(spec.buckets)
        ).alias(_BUCKET)

    def _write(
        self, df: DataFrame, version_name: str, table: str, spec: _BucketSpec
    ) -> list[str]:
        """Write one table of a version and return the names of its bucket directories."""
        folder = join_path(self.folder, version_name)
        bucketed_df = df.select(*self.schema.names, self._bucket(spec))
        with _unsorted_writes(df.sparkSession):
            if spec.is_clustered:
                typed_df = bucketed_df.withColumns(self._typed_key())
                write_bucketed(
                    typed_df, folder, table, self.key, spec.buckets, [_BUCKET]
                )
            else:
                write_table(
                    bucketed_df.hint("rebalance", _BUCKET), folder, table, [_BUCKET]
                )
        return [
            name
            for name in list_names(self.spark, join_path(folder, table))
            if name.startswith(_BUCKET)
        ]

    def _newest_layout(self) -> tuple[_BucketSpec, dict[str, Sequence[str]]]:
        for name in reversed(list_names(self.spark, self.folder)):
            if name.startswith(_PREFIX) and (
                manifest := read_manifest(self.spark, join_path(self.folder, name))
            ):
                layout = manifest.pop("layout")
                return _BucketSpec(**manifest), layout
        buckets = self.buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            _BucketSpec(
                buckets,
                SHUFFLE_HASH if self.is_clustered else self.hash_function,
                self.is_clustered,
            ),
            {},
        )

    def _layers(self, layout: Layout, spec: _BucketSpec) -> list[DataFrame]:
        """Return one DataFrame per layer: every bucket's base rows, then every bucket's first delta, and so on."""
        bucket_paths = (
            [join_path(table, bucket) for table in tables]
            for bucket, tables in layout.items()
        )
        base_paths, *delta_paths = (
            [*filter(None, layer)] for layer in zip_longest(*bucket_paths)
        )
        if not spec.is_clustered:
            return [*map(self._scan, (base_paths, *delta_paths))]
        clustered_base = read_bucketed(
            self.spark, self.folder, base_paths, self.schema, self.key, spec.buckets
        )
        return [clustered_base, *map(self._scan, delta_paths)]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(join_path(self.folder, path) for path in paths)
        )

    def _fold(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge the layers, keeping the latest row for each key. Each layer is scanned exactly once."""
        if len(layers) == 1:
            return layers[0]
        indexed = (
            layer.select(struct("*").alias("row"), lit(i).alias("age"))
            for i, layer in enumerate(layers)
        )
        grouped = reduce(DataFrame.union, indexed).groupBy(
            *(f"row.{name}" for name in self.key)
        )
        return grouped.agg(max_by("row", "age").alias("row")).select("row.*")

    def _newest_rows(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge like ``_fold``, but avoid shuffling the large base layer if it is clustered or few keys changed."""
        base, *deltas = layers
        if not deltas:
            return base
        changed_keys = reduce(
            DataFrame.union, (layer.select(*self.key) for layer in deltas)
        )
        unchanged = base.join(changed_keys, list(self.key), "anti").select(
            *self.schema.names
        )
        return unchanged.unionByName(self._fold(deltas))
