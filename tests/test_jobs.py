"""End-to-end job tests using the Python API and the CLI."""

import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from ratesmith import cli
from ratesmith.plans.reports import read_report
from ratesmith.queries import jobs_sql, mart_sql
from tests.awkward_tables import CLAIM_LINES, MALFORMED_POLICY_LINES, VALID_POLICY_LINES
from tests.support import assert_matches_sql, assert_same_rows, connect


def list_parquet_files(directory):
    return sorted(path.name for path in Path(directory).rglob("*.parquet"))


@pytest.fixture(scope="module")
def prepared(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("prepared")
    cli.main(["prepare", "--input", small_dir, "--output", str(output_dir)])
    return output_dir


def test_prepare_writes_snapshots_and_reports(spark, small_dir, prepared):
    for name in ("policies", "claims"):
        assert_matches_sql(
            spark.read.parquet(str(prepared / "snapshots" / name)),
            small_dir,
            f"FROM {name}",
        )
    assert_matches_sql(
        read_report(spark, prepared, "column_profile"), small_dir, mart_sql.MART_PROFILE
    )
    assert_matches_sql(
        read_report(spark, prepared, "numeric_summary"),
        small_dir,
        mart_sql.NUMERIC_SUMMARY,
    )
    assert_matches_sql(
        read_report(spark, prepared, "correlations"), small_dir, mart_sql.CORRELATIONS
    )
    assert (
        read_report(spark, prepared, "one_way_pure_premium")
        .select("factor")
        .distinct()
        .count()
        == 9
    )
    uniqueness_df = read_report(spark, prepared, "key_uniqueness").select(
        "table_name", "is_unique"
    )
    assert dict(uniqueness_df.collect()) == {"policies": True, "claims": False}


def test_load_builds_mart_from_text_files_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    for name, lines in {
        "policies": MALFORMED_POLICY_LINES + VALID_POLICY_LINES,
        "claims": CLAIM_LINES,
    }.items():
        (tmp_path / f"{name}.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    output_dir = tmp_path / "out"
    conn = connect(awkward_dir)
    for _ in range(2):
        cli.main(
            [
                "load",
                *(f"--{name}={tmp_path / name}.txt" for name in ("policies", "claims")),
                f"--output={output_dir}",
            ]
        )

    expected = conn.sql(f"SELECT * EXCLUDE line_id FROM ({jobs_sql.DELIVERED_MART})")
    assert_same_rows(
        spark.read.parquet(str(output_dir / "mart"))
        .select(*expected.columns)
        .collect(),
        expected.fetchall(),
    )
    quarantine_df = spark.read.parquet(
        str(output_dir / "quarantine" / "{policies,claims}")
    ).select("reason", "raw_line")
    assert_same_rows(
        quarantine_df.collect(),
        conn.sql(
            f"SELECT reason, raw_line FROM ({jobs_sql.REJECTED_LINES})"
        ).fetchall(),
    )
    assert read_report(spark, output_dir, "repeated_policies").collect() == [(1, 2)]


@pytest.mark.parametrize(
    "command, shown",
    [
        ("export --input DATA", "train"),
        ("select-cap --train DATA --caps 10k", "10K"),
        ("select-power --train DATA", "log_likelihood"),
        ("two-part --train DATA --holdout DATA", "priced"),
        ("refine --train DATA --holdout DATA --cap 30k", "refined_loss"),
        (
            "select-trees --train DATA --holdout DATA --max-rounds 2 --candidates {}",
            "holdout_loss",
        ),
    ],
)
def test_smaller_jobs_run_from_cli(spark, small_dir, tmp_path, capsys, command, shown):
    args = [small_dir if token == "DATA" else token for token in command.split()]
    cli.main(
        [
            *args,
            "--output",
            str(tmp_path),
            "--text-factors",
            "--numeric-factors",
            "drivage",
        ]
    )
    assert shown in capsys.readouterr().out and list_parquet_files(tmp_path)


def test_one_way_and_stream_commands(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "one-way",
            "drivage",
            "--input",
            small_dir,
            "--metric",
            "Pure Premium",
            "--cap",
            "100 k",
        ]
    )
    assert "(17.999, " in capsys.readouterr().out
    cli.main(
        ["stream", "monthly-frequency", "--input", small_dir, "--output", str(tmp_path)]
    )
    assert "stored_rows" in capsys.readouterr().out and list_parquet_files(
        tmp_path / "table"
    )
