"""Large-loss caps: labels, mart column names and capping expressions.

A cap is an integer monetary amount; ``None`` means uncapped.
"""

import re
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ratesmith.functions.columns import quoted
from ratesmith.schema import CLAIM_AMOUNT

Cap = int | None
CapRequest = int | float | str | None

# Per-claim caps included in a full mart.
STANDARD_CAPS = (
    1,
    10_000,
    25_000,
    50_000,
    *range(100_000, 1_000_000, 100_000),
    1_000_000,
    2_000_000,
)

# Cap used to fit and evaluate models.
MODELLING_CAP = 1_000_000

# Unit suffixes that analysts use when writing a cap.
_UNIT_MULTIPLIERS = {
    "": 1,
    "K": 10**3,
    "M": 10**6,
    "MM": 10**6,
    "MN": 10**6,
    "MIL": 10**6,
    "MIO": 10**6,
    "MILLION": 10**6,
}

_UNCAPPED = "uncapped"
_CAPPED_LOSS_PREFIX = f"{CLAIM_AMOUNT}_capped_"


def cap_label(cap: Cap) -> str:
    """Format a cap as ``25K``, ``1MIL`` etc., using the largest unit that divides it exactly so labels are unique."""
    if cap is None:
        return _UNCAPPED
    if cap < 1 or cap != int(cap):
        raise ValueError(f"a cap must be a positive whole amount, not {cap!r}")
    unit = next(unit for unit in ("MIL", "K", "") if cap % _UNIT_MULTIPLIERS[unit] == 0)
    return f"{int(cap) // _UNIT_MULTIPLIERS[unit]}{unit}"


def _cap_suffix(cap: Cap) -> str:
    return _UNCAPPED if cap is None else f"capped_{cap_label(cap).lower()}"


def loss_column(cap: Cap) -> str:
    return CLAIM_AMOUNT if cap is None else f"{CLAIM_AMOUNT}_{_cap_suffix(cap)}"


def severity_column(cap: Cap) -> str:
    return f"severity_{_cap_suffix(cap)}"


def pure_premium_column(cap: Cap) -> str:
    return f"pure_premium_{_cap_suffix(cap)}"


def _parse_amount(text: str) -> Fraction | None:
    match = re.fullmatch(
        r"([0-9]+(?:\.[0-9]+)?)([A-Z]*)", "".join(text.split()).upper()
    )
    return (
        Fraction(match[1]) * _UNIT_MULTIPLIERS[match[2]]
        if match and match[2] in _UNIT_MULTIPLIERS
        else None
    )


def get_available_caps(columns: Iterable[str]) -> list[int]:
    """Return the caps that have a loss column in ``columns``, in ascending order."""
    names = (name.lower() for name in columns)
    labels = (
        name.removeprefix(_CAPPED_LOSS_PREFIX)
        for name in names
        if name.startswith(_CAPPED_LOSS_PREFIX)
    )
    return sorted(int(amount) for amount in map(_parse_amount, labels) if amount)


def parse_cap(text: str) -> Cap:
    """Parse a cap from free-form text such as ``'250k'`` or ``'uncapped'``, without checking that a mart has it."""
    if text.strip().lower() == _UNCAPPED:
        return None
    amount = _parse_amount(text)
    if not amount or amount.denominator != 1:
        raise ValueError(f"a cap must be a positive whole amount, not {text!r}")
    return int(amount)


def resolve_cap(
    request: CapRequest, available_caps: Iterable[int] = STANDARD_CAPS
) -> Cap:
    """Resolve a number, or free-form text such as ``'25 k'`` or ``'2MM'``, to an available cap.

    Raises ``ValueError`` listing the available caps if there is no exact match.
    """
    if request is None or str(request).strip().lower() == _UNCAPPED:
        return None
    amount = _parse_amount(request) if isinstance(request, str) else request
    available_caps = list(available_caps)
    if amount not in available_caps:
        labels = ", ".join(map(cap_label, [*available_caps, None]))
        raise ValueError(
            f"no losses are prepared for the cap {request!r}; available: {labels}"
        )
    return int(amount)


def capped_total(amount_column: str, cap: Cap) -> Column:
    """Return an aggregate that caps each claim and sums the results. Null and NaN amounts count as zero."""
    amount_sql = f"coalesce(nanvl(cast({quoted(amount_column)} AS double), NULL), 0D)"
    return expr(
        f"sum({amount_sql})"
        if cap is None
        else f"sum(least({amount_sql}, {int(cap)}D))"
    )


def capped_amount(amount_column: str, cap: Cap) -> Column:
    """Cap a single claim amount. Null and NaN amounts return null, whereas ``least`` would return the cap."""
    amount_sql = f"nanvl(cast({quoted(amount_column)} AS double), NULL)"
    return expr(
        amount_sql
        if cap is None
        else f"if({amount_sql} > {int(cap)}D, {int(cap)}D, {amount_sql})"
    )
