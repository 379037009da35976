"""Feature preparation: build the training vocabulary and clean new risks to match it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from ratesmith.functions.columns import (
    as_double,
    unpivot_factors,
    as_factor_level,
    quoted,
    stack_rows,
    sum_or_zero,
)
from ratesmith.functions.parsing import finite_or_null, parse_decimal
from ratesmith.operators.combine import skew_left_join, find_hot_keys
from ratesmith.operators.ordering import with_position
from ratesmith.schema import (
    EXPOSURE,
    MISSING_LEVEL,
    POLICY_KEY,
    RATING_FACTORS,
    TARGET,
    Factors,
    column_type,
    is_numeric,
    require_columns,
)
from ratesmith.sources.storage import materialize

# Keeps the base score finite for a portfolio with no exposure or no losses.
_EPSILON = 1e-12

MAX_INLINE_LEVELS = 5_000


def numeric_value(df: DataFrame, name: str) -> Column:
    """Convert a numeric factor to a finite double, or null. Strings must be plain decimals, optionally padded."""
    if isinstance(column_type(df, name), IntegralType):
        return expr(f"cast({quoted(name)} AS double)")
    if is_numeric(df, name):
        return finite_or_null(as_double(name))
    return parse_decimal(expr(f"cast({quoted(name)} AS string)"), allow_padding=True)


def number_or_zero(df: DataFrame, name: str) -> Column:
    return coalesce(numeric_value(df, name), lit(0.0))


def clean_features(df: DataFrame, factors: Factors = RATING_FACTORS) -> DataFrame:
    """Fill null categories with the missing level, and null or invalid numbers with 0. Supports streaming."""
    require_columns(df, *factors.names)
    levels = {name: as_factor_level(name, MISSING_LEVEL) for name in factors.text}
    return df.withColumns(
        levels | {name: number_or_zero(df, name) for name in factors.numeric}
    )


def category_levels(
    df: DataFrame, names: Sequence[str] = RATING_FACTORS.text
) -> DataFrame:
    """Build the vocabulary, assigning each factor's levels a ``code`` in code point order, missing level last."""
    require_columns(df, *names)
    level_counts = (
        df.select(unpivot_factors(names, MISSING_LEVEL))
        .groupBy("factor", "level")
        .count()
    )
    levels = materialize(
        level_counts.withColumn(
            "is_missing", (col("level") == MISSING_LEVEL).cast("int")
        )
    )
    ranked_df = with_position(levels, ["is_missing", "level"], by=["factor"])
    code = expr("int(position - 1) AS code")
    return ranked_df.select("factor", "level", code, col("count").alias("policy_count"))


def distinct_levels(df: DataFrame, names: Sequence[str]) -> dict[str, list[str]]:
    """Collect each factor's levels in code point order, to store with a model. Nulls map to the missing level."""
    levels = {name: [] for name in names}
    if names:
        for factor, level in sorted(
            df.select(unpivot_factors(names, MISSING_LEVEL)).distinct().collect()
        ):
            levels[factor].append(level)
    return levels


def labelled_features(
    df: DataFrame,
    factors: Factors = RATING_FACTORS,
    target: str = TARGET,
    weight: str = EXPOSURE,
    keep: Sequence[str] = (POLICY_KEY,),
) -> DataFrame:
    """Return cleaned features with the label ``y`` and ``weight``. Missing labels and weights default to 0."""
    require_columns(df, target, weight, *keep)
    label, weight_col = (number_or_zero(df, name) for name in (target, weight))
    return clean_features(df, factors).select(
        *keep, *factors.names, label.alias(TARGET), weight_col.alias("weight")
    )


def base_score(features: DataFrame) -> DataFrame:
    """Return one row with the initial boosting score: the log of the weighted mean label."""
    mean = sum_or_zero(col(TARGET) * col("weight")) / greatest(
        F.sum("weight"), lit(_EPSILON)
    )
    return features.agg(log(mean + _EPSILON).alias("base_score"))


def training_frame(
    df: DataFrame,
    factors: Factors = RATING_FACTORS,
    target: str = TARGET,
    weight: str = EXPOSURE,
    key: str = POLICY_KEY,
) -> DataFrame:
    """Return ``labelled_features`` with the ``base_score`` added to every row."""
    features = labelled_features(df, factors, target, weight, keep=[key])
    return features.withColumn("base_score", base_score(features).scalar())


def _known_flag_name(name: str) -> str:
    return f"_known_{name}"


def _mark_known_levels(
    df: DataFrame, vocabulary: DataFrame, names: Sequence[str], max_inline: int
) -> tuple[DataFrame, set[str]]:
    """Add an in-vocabulary flag per factor, and also return the factors whose vocabulary has the missing level.

    Low-cardinality factors use an inline ``isin``. High-cardinality factors use a join in which hot keys bypass the
    shuffle. Hot keys are detected from the input for a batch, or from the vocabulary's training counts for a stream.
    """
    vocabulary = materialize(vocabulary.filter(col("factor").isin(*names)))
    has_missing = F.max(col("level") == MISSING_LEVEL).alias("has_missing")
    summary = (
        vocabulary.groupBy("factor")
        .agg(count("*").alias("levels"), has_missing)
        .collect()
    )
    high_cardinality = sorted(row.factor for row in summary if row.levels > max_inline)

    entries = (
        vocabulary.filter(~col("factor").isin(high_cardinality))
        .select("factor", "level")
        .collect()
    )
    inline = {
        name: [level for factor, level in entries if factor == name]
        for name in names
        if name not in high_cardinality
    }
    flagged_df = df.withColumns(
        {
            _known_flag_name(name): col(name).cast("string").isin(levels)
            for name, levels in inline.items()
        }
    )
    for name in high_cardinality:
        level = as_factor_level(name, MISSING_LEVEL).alias("_level")
        factor_vocabulary = vocabulary.filter(col("factor") == name).withColumnRenamed(
            "level", "_level"
        )
        counts = (
            factor_vocabulary
            if df.isStreaming
            else df.groupBy(level).agg(count("*").alias("policy_count"))
        )
        hot_levels = (
            find_hot_keys(counts, "_level", "policy_count")
            if "policy_count" in counts.columns
            else []
        )
        lookup_df = factor_vocabulary.select(
            "_level", lit(True).alias(_known_flag_name(name))
        ).distinct()
        flagged_df = skew_left_join(
            flagged_df.select("*", level), lookup_df, "_level", hot_levels
        ).fillna(False, [_known_flag_name(name)])
        flagged_df = flagged_df.drop("_level")
    return flagged_df, {row.factor for row in summary if row.has_missing}


def scoring_frame(
    df: DataFrame,
    vocabulary: DataFrame | None = None,
    factors: Factors = RATING_FACTORS,
    max_inline_levels: int = MAX_INLINE_LEVELS,
) -> DataFrame:
    """Clean new risks for scoring. Supports streaming.

    With a ``vocabulary``, null and unseen levels map to the missing level if it occurred in training, otherwise null.
    """
    if vocabulary is None:
        return clean_features(df, factors)
    require_columns(df, *factors.names)
    flagged_df, has_missing = _mark_known_levels(
        df, vocabulary, factors.text, max_inline_levels
    )
    levels = {
        name: when(
            col(_known_flag_name(name)), as_factor_level(name, MISSING_LEVEL)
        ).when(lit(name in has_missing), MISSING_LEVEL)
        for name in factors.text
    }
    return clean_features(
        flagged_df.withColumns(levels), Factors(numeric=factors.numeric)
    ).select(*df.columns)


def audit_inputs(
    risks: DataFrame,
    train: DataFrame,
    factors: Factors = RATING_FACTORS,
    key: str = "quote_id",
) -> DataFrame:
    """Count the risks with valid, null and invalid values for each factor. Duplicate records are counted once."""
    require_columns(risks, key, *factors.names)
    levels = train.select(
        stack_rows(
            {"factor": lit(n), "level": col(n).cast("string")} for n in factors.text
        )
    )
    flagged_df, _ = _mark_known_levels(
        risks, levels.dropna().distinct(), factors.text, MAX_INLINE_LEVELS
    )
    is_valid = {name: col(_known_flag_name(name)) for name in factors.text}
    is_valid |= {
        name: isnotnull(numeric_value(risks, name)) for name in factors.numeric
    }
    # Reduce values to nullable booleans before deduplicating, so free-form text is never shuffled.
    validity = flagged_df.select(
        key,
        *(when(isnotnull(name), is_valid[name]).alias(name) for name in factors.names),
    )
    counts = [
        struct(
            lit(name).alias("factor"),
            count("*").alias("quote_count"),
            count_if(name).alias("usable_values"),
            count_if(isnull(name)).alias("null_values"),
            count_if(~col(name)).alias("unusable_values"),
        )
        for name in factors.names
    ]
    return (
        validity.distinct()
        .agg(array(*counts).alias("counts"))
        .select(F.inline("counts"))
    )
