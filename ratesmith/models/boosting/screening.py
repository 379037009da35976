"""Factor screening by each factor's best single split (decision stump) at the start of boosting, without binning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, try_divide, when

from ratesmith.functions.columns import stack_rows
from ratesmith.functions.tweedie import check_power
from ratesmith.operators.features import labelled_features
from ratesmith.operators.ordering import Ordering
from ratesmith.schema import EXPOSURE, RATING_FACTORS, TARGET, Factors
from ratesmith.sources.storage import materialize

# Gains within this relative tolerance are treated as tied, as they differ only by summation order.
_TIE_TOLERANCE = 1e-10


def find_best_stumps(
    df: DataFrame,
    factors: Factors = RATING_FACTORS,
    target: str = TARGET,
    weight: str = EXPOSURE,
    power: float = 1.5,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Return the best split of each splittable factor, with its ``gain`` and both leaves' full Newton steps.

    Numeric values below ``threshold`` and text values equal to ``level`` go left.
    Ties are broken by the lowest threshold or level.
    """
    check_power(power)
    placeholder_threshold = lit(0.0)
    placeholder_level = lit("")
    factor_values = stack_rows(
        (
            {"factor": lit(name), "threshold": placeholder_threshold, "level": name}
            if name in factors.text
            else {"factor": lit(name), "threshold": name, "level": placeholder_level}
        )
        for name in factors.names
    )
    features_df = labelled_features(df, factors, target, weight, keep=()).select(
        "weight", TARGET, factor_values
    )
    value_totals_df = features_df.groupBy("factor", "threshold", "level").agg(
        F.sum("weight").alias("weight"),
        F.sum(col("weight") * col(TARGET)).alias("loss"),
        lit(1).alias("value"),
    )
    ordering = Ordering(
        materialize(value_totals_df), ["threshold", "level"], by=["factor"]
    )
    running_totals_df = ordering.running_totals("weight", "loss", "value")

    is_text = col("factor").isin(*factors.text)
    mean = try_divide("total_loss", "total_weight")
    totals = [col("total_weight"), col("total_loss")]
    left_sums = [
        when(is_text, col(name)).otherwise(expr(f"cum_{name} - {name}"))
        for name in ("weight", "loss")
    ]

    def compute_leaf_and_score(
        group_weight: Column, group_loss: Column
    ) -> tuple[Column, Column]:
        expected = group_weight * F.pow(mean, 2 - power)
        observed = group_loss * F.pow(mean, 1 - power)
        leaf = try_divide(
            observed - expected,
            (2 - power) * expected + (power - 1) * observed + l2_penalty,
        )
        return leaf, leaf * (observed - expected)

    left_leaf, left_score = compute_leaf_and_score(*left_sums)
    right_leaf, right_score = compute_leaf_and_score(
        totals[0] - left_sums[0], totals[1] - left_sums[1]
    )
    is_valid_split = when(is_text, col("total_value")).otherwise(col("cum_value")) > 1
    # At the mean rate the gradients sum to zero, so the root node's score is zero.
    candidates_df = running_totals_df.filter(is_valid_split & (mean > 0)).select(
        "factor",
        when(~is_text, col("threshold")).alias("threshold"),
        when(is_text, col("level")).alias("level"),
        (left_score + right_score).alias("gain"),
        left_leaf.alias("left_leaf"),
        right_leaf.alias("right_leaf"),
    )
    max_gain_df = candidates_df.groupBy("factor").agg(F.max("gain").alias("highest"))
    tied_df = candidates_df.join(broadcast(max_gain_df), "factor").filter(
        col("gain") >= col("highest") * (1 - _TIE_TOLERANCE)
    )
    stump = struct("threshold", "level", "gain", "left_leaf", "right_leaf")
    return (
        tied_df.groupBy("factor")
        .agg(F.min(stump).alias("stump"))
        .select("factor", "stump.*")
    )
