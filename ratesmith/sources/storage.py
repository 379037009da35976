"""Storage helpers for result tables, completion manifests and scratch tables on any Hadoop-compatible file system.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``, so they survive executor loss.
Only scratch folders created by this process are ever deleted.
"""

import json
import logging
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"


def join_path(folder: str, *parts: str) -> str:
    return posixpath.join(str(folder), *parts)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    qualified_paths = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (
            _resolve_hadoop_path(spark, first),
            _resolve_hadoop_path(spark, second),
        )
    )
    return len({hadoop_path.toString() for hadoop_path in qualified_paths}) == 1


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_count(spark: SparkSession, folder: str) -> int:
    return fingerprint(spark, folder)["files"] if exists(spark, folder) else 0


def fingerprint(spark: SparkSession, path: str) -> dict:
    """Return metadata used to detect whether a file or folder has been replaced."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return {
        "path": status.getPath().toString(),
        "modified": status.getModificationTime(),
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
    }


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file into memory, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: Mapping) -> None:
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by ``write_json``, or return ``None`` if it is missing or truncated."""
    try:
        return json.loads(read_bytes(spark, path) or b"")
    except ValueError:
        return None


def write_manifest(spark: SparkSession, folder: str, content: Mapping) -> None:
    """Mark a folder as complete. Call this last: a folder without a manifest is treated as a partial write."""
    write_json(spark, join_path(folder, _MANIFEST), content)


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    return read_json(spark, join_path(folder, _MANIFEST))


@contextmanager
def staged_table(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path and, on success, commit it as the table ``name`` in ``folder``.

    If the block raises, the existing table is left in place. Otherwise it is archived under ``folder/_replaced``,
    where retention is the owner's responsibility.
    """
    path = join_path(folder, name)
    staging_path = join_path(folder, f"_staging-{uuid.uuid4().hex}")
    try:
        yield staging_path
    except Exception:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise
    if exists(spark, path):
        archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        _move(spark, path, join_path(folder, "_replaced", archive_id, name))
        spark.catalog.refreshByPath(path)
    _move(spark, staging_path, path)


def write_table(
    frame: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    build_manifest: Callable[[str], Mapping] | None = None,
) -> DataFrame:
    """Write a Parquet ``staged_table`` and read it back. ``build_manifest``, if given, receives the staging path."""
    spark = frame.sparkSession
    with staged_table(spark, folder, name) as staging_path:
        frame.write.partitionBy(*partition_by).parquet(staging_path)
        if build_manifest:
            write_manifest(spark, staging_path, build_manifest(staging_path))
    return spark.read.schema(frame.schema).parquet(join_path(folder, name))


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratesmith-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A temporary folder in shared storage, deleted on ``discard``, context manager exit or application shutdown."""

    def __init__(self, spark: SparkSession):
        self.path = join_path(_scratch_root(spark), f"ratesmith-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def store(
        self, frame: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        path = join_path(self.path, uuid.uuid4().hex)
        frame.write.options(**(options or {})).parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    def discard(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def output_or_scratch(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a scratch folder that is deleted at application shutdown."""
    if output_dir:
        return output_dir
    folder = ScratchFolder(spark).path
    logger.info(
        "no output folder was given, so models and reports go to %s until the application ends",
        folder,
    )
    return folder


_materialized_folders: ContextVar[list[ScratchFolder]] = ContextVar(
    "materialized_folders", default=[]
)


def materialize(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Files are kept until ``release_materialized`` or shutdown."""
    scratch = ScratchFolder(frame.sparkSession)
    _materialized_folders.get().append(scratch)
    return scratch.store(frame, options)


def release_materialized() -> None:
    """Delete all results materialized in the current scope, to free storage once a long session no longer needs them."""
    folders = _materialized_folders.get()
    while folders:
        folders.pop().discard()


@contextmanager
def own_scratch() -> Iterator[None]:
    """Delete tables materialized within a block or decorated job on exit. Its results must be written elsewhere."""
    token = _materialized_folders.set([])
    try:
        yield
    finally:
        release_materialized()
        _materialized_folders.reset(token)


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block."""
    with ScratchFolder(frame.sparkSession) as scratch:
        yield scratch.store(frame)
