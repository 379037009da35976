"""Helpers for job outputs: Parquet reports under ``<output>/reports`` and model paths under ``<output>/models``."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratesmith.session import run_concurrently
from ratesmith.sources.storage import join_path, write_table

_REPORTS = "reports"


def model_path(output_dir: str, name: str) -> str:
    return join_path(output_dir, "models", name)


def write_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    return write_table(report, join_path(output_dir, _REPORTS), name)


def write_reports(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> None:
    """Build and write independent reports concurrently."""

    def build_and_write(name: str) -> None:
        write_report(builders[name](), output_dir, name)

    run_concurrently(spark, *(partial(build_and_write, name) for name in builders))


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(output_dir, _REPORTS, name))
