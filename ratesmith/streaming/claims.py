"""Streaming jobs for capped claims, running totals per policy, and merging late-arriving claims into the mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit, struct

from ratesmith.functions.caps import STANDARD_CAPS, get_available_caps
from ratesmith.operators.combine import skew_left_join, find_hot_keys
from ratesmith.operators.mart import add_targets, cap_claims, claim_totals, loss_columns
from ratesmith.operators.profile import repeated_keys
from ratesmith.schema import CLAIM_COUNT, POLICY_KEY
from ratesmith.sources.storage import join_path, materialized, write_table
from ratesmith.streaming.job import (
    StreamJob,
    append_job,
    deduplicate_stream,
    upsert_job,
)
from ratesmith.streaming.keyed_table import KeyedTable, consume_batch

UNMATCHED_CLAIMS = "unmatched_claims"


def capped_claims_job(
    claim_stream: DataFrame,
    folder: str,
    caps: Sequence[int] = STANDARD_CAPS,
    horizon: str | None = None,
) -> StreamJob:
    """Build a job that deduplicates reported claims and appends them with their capped amounts."""
    return append_job(
        cap_claims(
            deduplicate_stream(claim_stream, "claim_id", "reported_at", horizon), caps
        ),
        folder,
    )


def claim_totals_job(
    claims: DataFrame, folder: str, caps: Sequence[int] = STANDARD_CAPS
) -> StreamJob:
    """Build a job that upserts the running ``claim_totals`` for each policy key."""
    return upsert_job(claim_totals(claims, caps), folder, [POLICY_KEY])


def add_claims(mart: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the mart rows affected by new claims, with updated counts, losses and targets."""
    caps = get_available_caps(mart.columns)
    totals = claim_totals(claims, caps).withColumnRenamed("claim_rows", CLAIM_COUNT)
    matched = mart.join(
        totals.select(POLICY_KEY, struct("*").alias("added")), POLICY_KEY
    )
    sums = {
        name: expr(f"{name} + added.{name}")
        for name in (CLAIM_COUNT, *loss_columns(caps))
    }
    return add_targets(matched.withColumns(sums).drop("added"))


def _find_unmatched_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(repeated_keys(claims), POLICY_KEY, "row_count")
    joined = skew_left_join(
        claims,
        policies.select(POLICY_KEY, lit(True).alias("has_policy")),
        POLICY_KEY,
        hot_keys,
    )
    return joined.filter(isnull("has_policy")).select(*claims.columns)


def late_claims_job(
    initial_mart: DataFrame,
    claim_stream: DataFrame,
    folder: str,
    horizon: str | None = None,
) -> StreamJob:
    """Initialise the mart on the first run, and build a job that merges each reported claim into it exactly once.

    Claims with no matching policy are written to ``folder/unmatched_claims``.
    """
    spark = initial_mart.sparkSession
    mart = KeyedTable(
        spark,
        join_path(folder, "table"),
        [POLICY_KEY],
        initial_mart.schema,
        is_clustered=True,
    )
    if not mart.has_version(0):
        mart.upsert(initial_mart, 0)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mart.has_version(batch_id + 1):
            consume_batch(batch_df)
            return
        with materialized(batch_df) as claims, materialized(
            add_claims(mart.read(claims), claims)
        ) as updates:
            write_table(
                _find_unmatched_claims(claims, updates),
                join_path(folder, UNMATCHED_CLAIMS),
                f"batch={batch_id}",
            )
            mart.upsert(updates, batch_id + 1)

    unique_claims = deduplicate_stream(claim_stream, "claim_id", "reported_at", horizon)
    return StreamJob(
        unique_claims.writeStream.outputMode("update").foreachBatch(merge_batch),
        folder,
        mart.read,
    )
