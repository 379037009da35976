"""Portfolio experience analysis: overall rates, the impact of large-loss caps, and train/test mix comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from ratesmith.functions.caps import (
    STANDARD_CAPS,
    CapRequest,
    cap_label,
    capped_amount,
    capped_total,
    loss_column,
    get_available_caps,
    resolve_cap,
)
from ratesmith.functions.columns import (
    constant_array,
    unpivot_factors,
    ratio_or_zero,
    sum_or_zero,
)
from ratesmith.operators.combine import union_with_source
from ratesmith.schema import (
    CLAIM_AMOUNT,
    CLAIM_COUNT,
    EXPOSURE,
    POLICY_KEY,
    RATING_FACTORS,
    SET_NAME,
    TEST,
    TRAIN,
)
from ratesmith.sources.storage import materialize


def portfolio_metrics(mart: DataFrame, cap: CapRequest = None) -> DataFrame:
    """Return one row of portfolio totals and the frequency, severity and pure premium derived from them."""
    totals = mart.agg(
        count("*").alias("policy_count"),
        sum_or_zero(EXPOSURE).alias(EXPOSURE),
        sum_or_zero(CLAIM_COUNT).alias(CLAIM_COUNT),
        sum_or_zero(
            loss_column(resolve_cap(cap, get_available_caps(mart.columns)))
        ).alias("loss"),
    )
    return totals.withColumns(
        {
            "frequency": ratio_or_zero(CLAIM_COUNT, EXPOSURE),
            "severity": ratio_or_zero("loss", CLAIM_COUNT),
            "pure_premium": ratio_or_zero("loss", EXPOSURE),
        }
    )


def cap_scenario_study(
    policies: DataFrame, claims: DataFrame, caps: Sequence[int] = STANDARD_CAPS
) -> DataFrame:
    """Report the capped claim count, retained loss and target standard deviation for each cap and for no cap."""
    scenarios = [*caps, None]
    amount = capped_amount(CLAIM_AMOUNT, None)
    per_policy = claims.groupBy(POLICY_KEY).agg(
        array(*(capped_total(CLAIM_AMOUNT, cap) for cap in scenarios)).alias("losses"),
        array(*(count_if(amount > cap) for cap in caps), lit(0)).alias("claims_over"),
    )
    joined_df = policies.select(POLICY_KEY, EXPOSURE, CLAIM_COUNT).join(
        per_policy, POLICY_KEY, "left"
    )
    losses = [get("losses", index) for index in range(len(scenarios))]
    totals = joined_df.agg(
        sum_or_zero(EXPOSURE).alias(EXPOSURE),
        sum_or_zero(CLAIM_COUNT).alias(CLAIM_COUNT),
        sum_or_zero(losses[-1]).alias("uncapped_loss"),
        constant_array(map(cap_label, scenarios), "string").alias("cap_label"),
        array(
            *(sum_or_zero(get("claims_over", index)) for index in range(len(scenarios)))
        ).alias("claims_over"),
        array(*map(sum_or_zero, losses)).alias("loss"),
        array(*(stddev_samp(ratio_or_zero(loss, EXPOSURE)) for loss in losses)).alias(
            "pure_premium_std"
        ),
    )
    scenario = inline(
        arrays_zip("cap_label", "claims_over", "loss", "pure_premium_std")
    )
    return totals.select(EXPOSURE, CLAIM_COUNT, "uncapped_loss", scenario).select(
        "cap_label",
        "claims_over",
        "loss",
        ratio_or_zero("loss", "uncapped_loss").alias("retained_share"),
        ratio_or_zero("loss", CLAIM_COUNT).alias("severity"),
        ratio_or_zero("loss", EXPOSURE).alias("pure_premium"),
        "pure_premium_std",
    )


def _with_totals(levels: DataFrame, by: Sequence[str], *measures: str) -> DataFrame:
    """Add each group's ``total_<measure>`` to the materialized ``levels``.

    ``by`` holds only factor and cap columns, so the totals are small enough to broadcast.
    """
    totals = levels.groupBy(*by).agg(
        *(F.sum(name).alias(f"total_{name}") for name in measures)
    )
    return levels.join(broadcast(totals), list(by))


def cap_sensitivity(
    mart: DataFrame, factors: Sequence[str] = RATING_FACTORS.text
) -> DataFrame:
    """Compute each level's pure premium and relativity to the portfolio under every cap in the mart."""
    scenarios = [*get_available_caps(mart.columns), None]
    losses = [loss_column(cap) for cap in scenarios]
    long_df = mart.select(EXPOSURE, *losses, unpivot_factors(factors))
    levels = long_df.groupBy("factor", "level").agg(
        sum_or_zero(EXPOSURE).alias(EXPOSURE),
        array(*map(sum_or_zero, losses)).alias("loss"),
    )
    labels = constant_array(map(cap_label, scenarios), "string").alias("cap_label")
    by_cap = materialize(levels).select(
        "factor", "level", EXPOSURE, inline(arrays_zip(labels, "loss"))
    )

    premium = ratio_or_zero("loss", EXPOSURE)
    relativity = try_divide(premium, ratio_or_zero("total_loss", f"total_{EXPOSURE}"))
    return _with_totals(by_cap, ["factor", "cap_label"], "loss", EXPOSURE).select(
        "factor",
        "level",
        "cap_label",
        EXPOSURE,
        "loss",
        premium.alias("pure_premium"),
        relativity.alias("relativity"),
    )


def level_mix(
    train: DataFrame, test: DataFrame, factors: Sequence[str] = RATING_FACTORS.text
) -> DataFrame:
    """Compare policy count, exposure share and frequency per level across sets, flagging levels unseen in training."""
    columns = (EXPOSURE, CLAIM_COUNT, *factors)
    df = union_with_source(
        {TRAIN: train.select(*columns), TEST: test.select(*columns)}, SET_NAME
    )
    long_df = df.select(
        (col(SET_NAME) == TEST).alias("is_test"),
        EXPOSURE,
        CLAIM_COUNT,
        unpivot_factors(factors),
    )
    splits = {TRAIN: ~col("is_test"), TEST: col("is_test")}
    levels = long_df.groupBy("factor", "level").agg(
        *(
            count_if(in_split).alias(f"{split}_policies")
            for split, in_split in splits.items()
        ),
        *(
            F.sum(when(in_split, col(EXPOSURE))).alias(f"{split}_exposure")
            for split, in_split in splits.items()
        ),
        *(
            F.sum(when(in_split, col(CLAIM_COUNT))).alias(f"{split}_claims")
            for split, in_split in splits.items()
        ),
    )
    return _with_totals(
        materialize(levels), ["factor"], *(f"{split}_exposure" for split in splits)
    ).select(
        "factor",
        "level",
        *(f"{split}_policies" for split in splits),
        *(
            ratio_or_zero(f"{split}_exposure", f"total_{split}_exposure").alias(
                f"{split}_share"
            )
            for split in splits
        ),
        *(
            ratio_or_zero(f"{split}_claims", f"{split}_exposure").alias(
                f"{split}_frequency"
            )
            for split in splits
        ),
        (col("train_policies") == 0).alias("unseen"),
    )


def train_test_balance(
    train: DataFrame, test: DataFrame, cap: CapRequest = None
) -> DataFrame:
    """Return ``portfolio_metrics`` for each mart, with the number of policy keys that appear in both."""
    shared_keys = (
        train.select(POLICY_KEY)
        .distinct()
        .join(test.select(POLICY_KEY).distinct(), POLICY_KEY, "semi")
    )
    metrics = union_with_source(
        {TRAIN: portfolio_metrics(train, cap), TEST: portfolio_metrics(test, cap)},
        SET_NAME,
    )
    return metrics.withColumn("shared_policies", shared_keys.agg(count("*")).scalar())
