"""Column names, rating factors and input table schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POLICY_KEY = "idpol"
CLAIM_COUNT = "claimnb"
EXPOSURE = "exposure"
CLAIM_AMOUNT = "claimamount"
TARGET = "y"

# Columns present in every policy table, regardless of its rating factors.
POLICY_MEASURES = (POLICY_KEY, CLAIM_COUNT, EXPOSURE)

SET_NAME = "set_name"
TRAIN = "train"
TEST = "test"

# Booked exposure totals are rounded to this many decimal places, so that a cancelled policy sums to exactly 0.
EXPOSURE_DECIMALS = 6

# Placeholders for null factor values in reports and model features, respectively.
NA_LEVEL = "NA"
MISSING_LEVEL = "__MISSING__"


@dataclass(frozen=True)
class Factors:
    """Rating factor column names, grouped into categorical (``text``) and ``numeric`` factors."""

    text: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "text", tuple(self.text))
        object.__setattr__(self, "numeric", tuple(self.numeric))
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ValueError("a factor is named twice")

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.text, *self.numeric)


RATING_FACTORS = Factors(
    text=("area", "vehbrand", "vehgas", "region"),
    numeric=("vehpower", "vehage", "drivage", "bonusmalus", "density"),
)

TARIFFS = ("current_premium", "new_premium", "banded_premium", "additive_premium")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


POLICIES = _build_schema(
    idpol=LongType(),
    claimnb=LongType(),
    exposure=DoubleType(),
    area=StringType(),
    vehpower=IntegerType(),
    vehage=IntegerType(),
    drivage=IntegerType(),
    bonusmalus=IntegerType(),
    vehbrand=StringType(),
    vehgas=StringType(),
    density=IntegerType(),
    region=StringType(),
)
CLAIMS = _build_schema(idpol=LongType(), claimamount=DoubleType())
POLICY_PERIODS = StructType(
    [*POLICIES, *_build_schema(period_start=DateType(), booked_at=TimestampType())]
)
PREMIUMS = _build_schema(idpol=LongType(), **dict.fromkeys(TARIFFS, DoubleType()))
LATE_CLAIMS = _build_schema(
    claim_id=LongType(),
    idpol=LongType(),
    claimamount=DoubleType(),
    reported_at=TimestampType(),
)
QUOTES = _build_schema(
    quote_id=LongType(),
    quoted_at=TimestampType(),
    **dict.fromkeys(RATING_FACTORS.names, StringType()),
)
DELIVERED_LINES = _build_schema(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)
TREE_NODES = _build_schema(
    tree_no=LongType(),
    node_no=LongType(),
    feature=StringType(),
    threshold=DoubleType(),
    left_levels=ArrayType(StringType()),
    missing_left=BooleanType(),
    leaf_value=DoubleType(),
)

TABLE_SCHEMAS = {
    "policies": POLICIES,
    "claims": CLAIMS,
    "holdout_policies": POLICIES,
    "holdout_claims": CLAIMS,
    "policy_periods": POLICY_PERIODS,
    "premiums": PREMIUMS,
    "late_claims": LATE_CLAIMS,
    "quotes": QUOTES,
    "policy_lines": DELIVERED_LINES,
    "claim_lines": DELIVERED_LINES,
    "tariff_trees": TREE_NODES,
}


def require_columns(df: DataFrame, *names: str, table: str = "the input") -> None:
    """Raise ``KeyError`` listing all missing columns before any job starts. Case-insensitive, as in Spark."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in available]
    if missing:
        raise KeyError(f"{table} lacks the column(s) {', '.join(missing)}")


def column_type(df: DataFrame, name: str) -> DataType:
    require_columns(df, name)
    return next(
        field.dataType for field in df.schema if field.name.lower() == name.lower()
    )


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(column_type(df, name), NumericType)
