"""Incrementally updated experience tables: pure premium by factor level and claim frequency by cover month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, sqrt, trunc

from ratesmith.functions.caps import MODELLING_CAP, loss_column
from ratesmith.functions.columns import as_factor_level, ratio_or_zero, sum_or_zero
from ratesmith.operators.mart import claim_totals
from ratesmith.schema import CLAIM_COUNT, EXPOSURE, EXPOSURE_DECIMALS, POLICY_KEY
from ratesmith.sources.storage import join_path, materialized
from ratesmith.streaming.job import StreamJob, upsert_job
from ratesmith.streaming.keyed_table import KeyedTable


def pure_premium_job(
    policies: DataFrame,
    claims: DataFrame,
    folder: str,
    factor: str = "region",
    cap: int = MODELLING_CAP,
) -> StreamJob:
    """Build a job that updates the capped pure premium per ``factor`` level from streaming claims and static policies.

    Each micro-batch is aggregated by policy before the join to avoid skew: a stream-static join would send all of a
    fleet's claims to one task. The policy-to-level lookup is bucketed by key, so a batch reads only the buckets it needs.
    """
    levels = policies.select(
        POLICY_KEY, as_factor_level(factor).alias(factor), EXPOSURE
    )
    exposures = levels.groupBy(factor).agg(sum_or_zero(EXPOSURE).alias(EXPOSURE))
    initial_totals = exposures.selectExpr(
        "*", "0L AS claim_rows", "0D AS loss", "0D AS pure_premium"
    )
    spark = policies.sparkSession
    lookup_schema = levels.drop(EXPOSURE).schema
    lookup = KeyedTable(
        spark, join_path(folder, "policy_levels"), [POLICY_KEY], lookup_schema
    )
    table = KeyedTable(
        spark, join_path(folder, "table"), [factor], initial_totals.schema, buckets=1
    )
    if not table.has_version(0):
        lookup.upsert(levels, 0)
        table.upsert(initial_totals, 0)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(claim_totals(batch_df, [cap])) as totals:
            by_level = totals.join(lookup.read(totals), POLICY_KEY).groupBy(factor)
            deltas = by_level.agg(
                F.sum("claim_rows").alias("new_rows"),
                F.sum(loss_column(cap)).alias("new_loss"),
            )
            sums = {
                "claim_rows": expr("claim_rows + new_rows"),
                "loss": expr("loss + new_loss"),
            }
            updates = table.read().join(deltas, factor).withColumns(sums)
            table.upsert(
                updates.withColumn("pure_premium", ratio_or_zero("loss", EXPOSURE)),
                batch_id + 1,
            )

    return StreamJob(claims.writeStream.foreachBatch(merge_batch), folder, table.read)


def monthly_frequency(periods: DataFrame, factor: str = "area") -> DataFrame:
    """Compute claim frequency and its Poisson standard error by cover month and level, for batch or streaming input."""
    grouped = periods.groupBy(
        trunc("period_start", "month").alias("cover_month"),
        as_factor_level(factor).alias(factor),
    )
    totals = grouped.agg(
        count("*").alias("period_rows"),
        sum_or_zero(CLAIM_COUNT).alias(CLAIM_COUNT),
        F.round(sum_or_zero(EXPOSURE), EXPOSURE_DECIMALS).alias(EXPOSURE),
    )
    return totals.withColumns(
        {
            "frequency": ratio_or_zero(CLAIM_COUNT, EXPOSURE),
            "std_error": ratio_or_zero(sqrt(CLAIM_COUNT), EXPOSURE),
        }
    )


def monthly_frequency_job(
    periods: DataFrame, folder: str, factor: str = "area"
) -> StreamJob:
    """Build a job that upserts ``monthly_frequency``. Late bookings and cancellations update months already stored."""
    return upsert_job(
        monthly_frequency(periods, factor), folder, ["cover_month", factor], buckets=1
    )
