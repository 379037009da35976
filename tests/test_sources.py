from pathlib import Path
from types import SimpleNamespace

import pytest

from ratesmith.schema import CLAIMS
from ratesmith.session import run_concurrently
from ratesmith.sources.delivery import read_lines
from ratesmith.sources.storage import (
    ScratchFolder,
    materialize,
    materialized,
    own_scratch,
    read_manifest,
    release_materialized,
    write_manifest,
    write_table,
)
from ratesmith.sources.tables import read_table
from ratesmith.streaming.job import read_stream


def test_csv_columns_are_matched_by_header_and_cast_to_schema(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(
        "ClaimAmount,note,IDpol\n12.5,x,5000000001\n,y,2\n"
    )
    claims_df = read_table(spark, tmp_path, "claims")
    assert claims_df.schema == CLAIMS and claims_df.collect() == [
        (5000000001, 12.5),
        (2, None),
    ]


def test_malformed_csv_value_raises_instead_of_becoming_null(spark, tmp_path):
    (tmp_path / "claims.csv").write_text("idpol,claimamount\n1,pending\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_table(spark, tmp_path, "claims").collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="policies"):
        read_table(spark, tmp_path, "policies")


def test_truncated_manifest_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "_manifest.json").write_text('{"cut": "sho')
    assert read_manifest(spark, tmp_path) is None
    write_manifest(spark, tmp_path, {"level": "École"})
    assert read_manifest(spark, tmp_path) == {"level": "École"}


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_materialized_tables_can_be_released(spark):
    files = [
        Path(uri.removeprefix("file://"))
        for uri in materialize(spark.range(3)).inputFiles()
    ]
    release_materialized()
    assert files and not any(file.exists() for file in files)


def test_overwrite_archives_existing_files(spark, tmp_path):
    (tmp_path / "mart").mkdir()
    (tmp_path / "mart" / "notes.txt").write_text("kept")
    assert [
        write_table(spark.range(num_rows), tmp_path, "mart").count()
        for num_rows in (5, 2)
    ] == [5, 2]
    assert [
        file.read_text() for file in (tmp_path / "_replaced").rglob("notes.txt")
    ] == ["kept"]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(5), tmp_path, "mart")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_table(spark.range(9).selectExpr("1 div (id - 7) AS id"), tmp_path, "mart")
    assert (
        spark.read.parquet(str(tmp_path / "mart")).count() == 5
        and not (tmp_path / "_replaced").exists()
    )


def test_job_releases_only_its_own_scratch_tables(spark):
    def create_scratch_file():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    unrelated_file = create_scratch_file()
    with own_scratch():
        job_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
    assert unrelated_file.exists() and not any(file.exists() for file in job_files)


def test_read_lines_preserves_path_and_line_number_across_file_splits(spark, tmp_path):
    files = [tmp_path / day / "claims.csv" for day in ("monday", "tuesday")]
    for file in files:
        file.parent.mkdir()
        file.write_text(
            "".join(f"{file.parent.name} {lineno}\n" for lineno in range(1, 301))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines_df = read_lines(spark, str(tmp_path / "*" / "claims.csv"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (lineno, f"file:{file}", f"{file.parent.name} {lineno}")
        for file in files
        for lineno in range(1, 301)
    ]
    assert sorted(lines_df.collect()) == sorted(expected)


def test_read_stream_rejects_source_with_missing_column(spark, tmp_path):
    (tmp_path / "claims").mkdir()
    assert read_stream(spark, tmp_path, "claims").isStreaming
    spark.range(1).toDF("idpol").write.mode("append").parquet(str(tmp_path / "claims"))
    with pytest.raises(KeyError, match="claimamount"):
        read_stream(spark, tmp_path, "claims")


def test_scratch_folder_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=context))
