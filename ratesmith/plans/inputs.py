"""Readers that load portfolio data as input for jobs and queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratesmith.functions.caps import STANDARD_CAPS
from ratesmith.operators.features import numeric_value
from ratesmith.operators.mart import build_mart, with_target
from ratesmith.schema import (
    POLICIES,
    POLICY_KEY,
    POLICY_MEASURES,
    RATING_FACTORS,
    Factors,
    require_columns,
)
from ratesmith.sources.tables import (
    has_table,
    read_as_stored,
    read_table,
    repartition_by_key,
)


def _missing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name.lower() not in map(str.lower, df.columns)]


def read_policies(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    factors: Factors = RATING_FACTORS,
    repartition: bool = False,
) -> DataFrame:
    """Read a policy table, selecting the available schema columns and all ``factors``.

    Any stored column can be a factor. Factors missing from the table are left-joined from ``premiums`` and are
    null for unmatched policies. Raises ``KeyError`` if a factor is in neither table.
    ``repartition`` limits the rows sorted per task, both in that join and in later joins on the policy ID.
    """
    policies = read_as_stored(spark, data_dir, table_name, required=POLICY_MEASURES)
    policies = repartition_by_key(policies, POLICY_KEY) if repartition else policies
    if (missing_factors := _missing_columns(policies, factors.names)) and has_table(
        spark, data_dir, "premiums"
    ):
        premiums = read_as_stored(spark, data_dir, "premiums", required=[POLICY_KEY])
        lookup_factors = [
            factor
            for factor in missing_factors
            if not _missing_columns(premiums, [factor])
        ]
        policies = policies.join(
            premiums.select(POLICY_KEY, *lookup_factors), POLICY_KEY, "left"
        )
    require_columns(policies, *factors.names, table=table_name)

    available_fields = [
        field for field in POLICIES if not _missing_columns(policies, [field.name])
    ]
    factor_exprs = {factor: col(factor).cast("string") for factor in factors.text}
    factor_exprs |= {
        factor: numeric_value(policies, factor) for factor in factors.numeric
    }
    return policies.select(
        *(
            F.expr(
                f"cast({field.name} AS {field.dataType.simpleString()}) {field.name}"
            )
            for field in available_fields
        ),
        *(
            expr.alias(factor)
            for factor, expr in factor_exprs.items()
            if factor.lower() not in POLICIES.names
        ),
    )


def read_portfolio(
    spark: SparkSession,
    data_dir: str,
    holdout: bool = False,
    factors: Factors = RATING_FACTORS,
) -> tuple[DataFrame, DataFrame]:
    """Read ``policies`` and ``claims``, or ``holdout_policies`` and ``holdout_claims`` if ``holdout`` is set."""
    prefix = "holdout_" if holdout else ""
    return read_policies(spark, data_dir, f"{prefix}policies", factors), read_table(
        spark, data_dir, f"{prefix}claims"
    )


def read_mart(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[int] = STANDARD_CAPS,
    holdout: bool = False,
    factors: Factors = RATING_FACTORS,
) -> DataFrame:
    return build_mart(*read_portfolio(spark, data_dir, holdout, factors), caps)


def read_labelled(
    spark: SparkSession, data_dir: str, holdout: bool = False
) -> DataFrame:
    """Read the policies and add the modelling target ``y``."""
    return with_target(*read_portfolio(spark, data_dir, holdout))
