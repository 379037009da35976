"""The policy mart: one row per policy with its losses and targets under each large-loss cap.

Claims are capped individually and aggregated before the join, so a fleet policy with millions of claims shuffles
only one partial sum per task. The optimizer prunes the columns of any caps a query does not use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from ratesmith.functions.caps import (
    MODELLING_CAP,
    STANDARD_CAPS,
    Cap,
    CapRequest,
    cap_label,
    capped_amount,
    capped_total,
    loss_column,
    get_available_caps,
    pure_premium_column,
    resolve_cap,
    severity_column,
)
from ratesmith.functions.columns import ratio_or_zero, stack_rows
from ratesmith.operators.combine import skew_left_join
from ratesmith.operators.ordering import top_ranked
from ratesmith.schema import (
    CLAIM_AMOUNT,
    CLAIM_COUNT,
    EXPOSURE,
    POLICY_KEY,
    TARGET,
    require_columns,
)


def loss_columns(caps: Sequence[int]) -> list[str]:
    """Return the uncapped loss column name, followed by one name per cap."""
    return [loss_column(cap) for cap in (None, *caps)]


def cap_claims(
    claims: DataFrame, caps: Sequence[int] = STANDARD_CAPS, amount: str = CLAIM_AMOUNT
) -> DataFrame:
    """Add a capped claim amount column for each cap. Supports streaming."""
    require_columns(claims, amount, table="claims")
    return claims.withColumns(
        {loss_column(cap): capped_amount(amount, cap) for cap in caps}
    )


def claim_totals(
    claims: DataFrame,
    caps: Sequence[int] = STANDARD_CAPS,
    key: str = POLICY_KEY,
    amount: str = CLAIM_AMOUNT,
) -> DataFrame:
    """Aggregate claims by policy key into ``claim_rows`` and uncapped and capped losses. Supports streaming."""
    require_columns(claims, key, amount, table="claims")
    losses = (
        capped_total(amount, cap).alias(loss_column(cap)) for cap in (None, *caps)
    )
    return claims.groupBy(key).agg(count("*").alias("claim_rows"), *losses)


def policy_losses(
    policies: DataFrame,
    claims: DataFrame,
    caps: Sequence[int] = STANDARD_CAPS,
    key: str = POLICY_KEY,
    hot_keys: Sequence = (),
) -> DataFrame:
    """Join loss totals onto policies, using 0 for policies with no claims. Orphan claims are dropped.

    ``hot_keys`` is only needed when ``policies`` itself is heavily skewed on the join key.
    """
    require_columns(policies, key, table="policies")
    df = skew_left_join(policies, claim_totals(claims, caps, key), key, hot_keys)
    return df.select(
        *policies.columns,
        *(expr(f"coalesce({name}, 0D) AS {name}") for name in loss_columns(caps)),
    )


def add_targets(
    losses: DataFrame, exposure: str = EXPOSURE, claim_count: str = CLAIM_COUNT
) -> DataFrame:
    """Add or overwrite frequency, plus severity and pure premium per loss column. A zero denominator gives 0."""
    require_columns(losses, exposure, claim_count, CLAIM_AMOUNT)
    scenarios = (None, *get_available_caps(losses.columns))
    return losses.withColumns(
        {
            "frequency": ratio_or_zero(claim_count, exposure),
            **{
                severity_column(cap): ratio_or_zero(loss_column(cap), claim_count)
                for cap in scenarios
            },
            **{
                pure_premium_column(cap): ratio_or_zero(loss_column(cap), exposure)
                for cap in scenarios
            },
        }
    )


def build_mart(
    policies: DataFrame, claims: DataFrame, caps: Sequence[int] = STANDARD_CAPS
) -> DataFrame:
    """Build the policy mart with losses and targets (61 columns with the standard caps)."""
    return add_targets(policy_losses(policies, claims, caps))


def with_target(
    policies: DataFrame, claims: DataFrame, cap: Cap = MODELLING_CAP
) -> DataFrame:
    """Add only the modelling target ``y``, each policy's pure premium under ``cap``."""
    losses = policy_losses(policies, claims, [] if cap is None else [cap])
    return losses.select(
        *policies.columns, ratio_or_zero(loss_column(cap), EXPOSURE).alias(TARGET)
    )


def select_capped_losses(
    mart: DataFrame, requests: Sequence[CapRequest], key: str = POLICY_KEY
) -> DataFrame:
    """Unpivot losses into one ``(key, cap_label, loss)`` row per policy and requested cap."""
    caps = dict.fromkeys(
        resolve_cap(request, get_available_caps(mart.columns)) for request in requests
    )
    return mart.select(
        key,
        stack_rows(
            {"cap_label": lit(cap_label(cap)), "loss": loss_column(cap)} for cap in caps
        ),
    )


def preview_mart(
    policies: DataFrame, claims: DataFrame, limit: int = 5, caps: Sequence[int] = ()
) -> DataFrame:
    """Build the mart for the first ``limit`` policies by key, aggregating only their claims."""
    subset = policies.orderBy(POLICY_KEY).limit(limit)
    return build_mart(
        subset, claims.join(subset.select(POLICY_KEY), POLICY_KEY, "semi"), caps
    ).orderBy(POLICY_KEY)


def largest_pure_premiums(
    policies: DataFrame, claims: DataFrame, limit: int = 20, cap: int = MODELLING_CAP
) -> DataFrame:
    """Return the top policies by uncapped pure premium, with their largest claim and pure premium under ``cap``."""
    totals = claims.groupBy(POLICY_KEY).agg(
        capped_total(CLAIM_AMOUNT, None).alias("loss"),
        F.max(capped_amount(CLAIM_AMOUNT, None)).alias("largest_claim"),
        capped_total(CLAIM_AMOUNT, cap).alias("capped_loss"),
    )
    rates = policies.join(totals, POLICY_KEY, "left").select(
        POLICY_KEY,
        EXPOSURE,
        coalesce("loss", lit(0.0)).alias("loss"),
        "largest_claim",
        ratio_or_zero("loss", EXPOSURE).alias("pure_premium"),
        ratio_or_zero("capped_loss", EXPOSURE).alias(pure_premium_column(cap)),
    )
    return top_ranked(rates, [-col("pure_premium"), POLICY_KEY], limit)


def reconcile_claim_counts(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the policy keys whose claim rows do not match the recorded claim count, or that have no policy."""
    expected_df = policies.select(
        POLICY_KEY, CLAIM_COUNT, lit(True).alias("has_policy")
    )
    df = expected_df.join(claim_totals(claims, caps=()), POLICY_KEY, "full").fillna(
        0, ["claim_rows", CLAIM_AMOUNT]
    )
    issue = (
        when(isnull("has_policy"), "no_policy")
        .when(col("claim_rows") < col(CLAIM_COUNT), "missing_rows")
        .when(col("claim_rows") > col(CLAIM_COUNT), "extra_rows")
    )
    issues = df.select(
        POLICY_KEY,
        issue.alias("issue"),
        CLAIM_COUNT,
        "claim_rows",
        col(CLAIM_AMOUNT).alias("loss"),
    )
    return issues.filter(isnotnull("issue"))
