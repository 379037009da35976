"""DuckDB reference SQL for the queries in ``regressions`` that do not require a solver."""

from ratesmith.queries.shared_sql import (
    COMPLETE_CASE_FILTER,
    NUMERIC,
    TEXT,
    losses,
    union,
)

FLAT_PREMIUM = f"""
SELECT *, flat_premium * exposure AS expected_loss
FROM (
    SELECT idpol, exposure, (SELECT sum(uncapped) / sum(exposure) FROM {losses()} WHERE exposure > 0) AS flat_premium
    FROM holdout_policies)"""

_NULL_FACTOR = "SELECT idpol, '$' AS factor, NULL AS value, 'null' AS reason FROM holdout_policies WHERE $ IS NULL"
_UNSEEN_LEVEL = f"""SELECT idpol, '$', $, 'unseen_level' FROM holdout_policies
    WHERE $ IS NOT NULL AND $ NOT IN (SELECT $ FROM policies WHERE {COMPLETE_CASE_FILTER})"""

UNSCORABLE_POLICIES = (
    f"{union(_NULL_FACTOR, TEXT + NUMERIC)} UNION ALL {union(_UNSEEN_LEVEL, TEXT)}"
)
