"""Ingest raw text lines into typed tables and a mart, quarantining invalid lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ratesmith.functions.caps import STANDARD_CAPS
from ratesmith.operators.combine import find_hot_keys
from ratesmith.operators.mart import add_targets, policy_losses
from ratesmith.operators.profile import repeated_keys
from ratesmith.plans.reports import write_report
from ratesmith.schema import POLICY_KEY, TABLE_SCHEMAS
from ratesmith.session import run_concurrently
from ratesmith.sources.delivery import (
    ACCEPTED,
    accepted_rows,
    parse_lines,
    rejected_lines,
)
from ratesmith.sources.storage import join_path, materialized, own_scratch, write_table


def load_delivery(lines: DataFrame, table_name: str, output_dir: str) -> DataFrame:
    """Write accepted lines to ``<output>/<table_name>`` and rejected lines to ``<output>/quarantine/<table_name>``.

    ``table_name`` is ``policies`` or ``claims``. Returns the typed table, read back from storage.
    """
    parsed_df = parse_lines(lines, TABLE_SCHEMAS[table_name])
    raw_line_if_rejected = when(col("outcome") != ACCEPTED, col("raw_line"))
    with materialized(
        parsed_df.withColumn("raw_line", raw_line_if_rejected)
    ) as staged_df:
        accepted_df, _ = run_concurrently(
            lines.sparkSession,
            lambda: write_table(accepted_rows(staged_df), output_dir, table_name),
            lambda: write_table(
                rejected_lines(staged_df),
                join_path(output_dir, "quarantine"),
                table_name,
            ),
        )
    return accepted_df


@own_scratch()
def delivery_to_mart(
    policy_lines: DataFrame,
    claim_lines: DataFrame,
    output_dir: str,
    caps: Sequence[int] = STANDARD_CAPS,
) -> DataFrame:
    """Ingest the policy and claim lines, write ``<output>/mart`` and return the mart, read back from storage.

    Duplicate policy IDs are reported but not deduplicated: each row gets the policy's full loss.
    """
    policies, claims = run_concurrently(
        policy_lines.sparkSession,
        lambda: load_delivery(policy_lines, "policies", output_dir),
        lambda: load_delivery(claim_lines, "claims", output_dir),
    )
    duplicate_keys = write_report(
        repeated_keys(policies), output_dir, "repeated_policies"
    )
    losses = policy_losses(
        policies,
        claims,
        caps,
        hot_keys=find_hot_keys(duplicate_keys, POLICY_KEY, "row_count"),
    )
    return write_table(add_targets(losses), output_dir, "mart")
