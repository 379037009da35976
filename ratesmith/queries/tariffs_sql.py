"""DuckDB reference SQL for the queries in ``tariffs``, using plain global window functions."""

from ratesmith.queries.shared_sql import TARIFFS, TEXT, losses, union

_RATED = f"""WITH rated AS (SELECT *, 1::DOUBLE AS flat FROM {losses()} JOIN premiums USING (idpol)),
priced AS ({union("SELECT '$' AS tariff, $ AS price, idpol, exposure, y FROM rated", TARIFFS)})"""


def _decile(order_by: str, partition_clause: str = "") -> str:
    """Build an exposure-weighted decile expression. Sums use DECIMAL to avoid rounding errors at the boundaries."""
    exposure = "exposure::DECIMAL(28, 12)"
    cumsum = f"sum({exposure}) OVER ({partition_clause} ORDER BY {order_by}, idpol)"
    total = f"sum({exposure}) OVER ({partition_clause})"
    return f"if({total} = 0, NULL, 1 + {' + '.join(f'(10 * {cumsum} > {k} * {total})::INT' for k in range(1, 10))})"


def _lift(rate: str) -> str:
    loss = f"sum({rate} * exposure)"
    return f"{loss} / sum(exposure) / nullif(sum({loss}) OVER w / sum(sum(exposure)) OVER w, 0)"


def _curve(baseline: str, challenger: str, group_by: str = "''") -> str:
    ratio = f"""CASE WHEN {baseline} <> 0 THEN {challenger} / {baseline}
        WHEN {challenger} > 0 THEN 'inf'::DOUBLE WHEN {challenger} < 0 THEN '-inf'::DOUBLE END"""
    return f"""(
    SELECT *, (p_dist - lag(p_dist, 1, 0) OVER along) * (l_dist + lag(l_dist, 1, 0) OVER along) AS twice_area
    FROM (
        SELECT {group_by} AS curve, row_number() OVER upto AS position, idpol,
            sum({baseline}) OVER upto / nullif(sum({baseline}) OVER (PARTITION BY {group_by}), 0) AS p_dist,
            sum(y) OVER upto / nullif(sum(y) OVER (PARTITION BY {group_by}), 0) AS l_dist
        FROM rated WHERE {baseline} IS NOT NULL AND {challenger} IS NOT NULL
        WINDOW upto AS (PARTITION BY {group_by} ORDER BY {ratio} NULLS LAST, idpol))
    WINDOW along AS (PARTITION BY curve ORDER BY position))"""


BANDED_TARIFF_DECILES = f"""
SELECT idpol, banded_premium AS score, exposure, {_decile("banded_premium")} AS decile
FROM policies JOIN premiums USING (idpol) WHERE banded_premium IS NOT NULL"""

LIFT_BY_TARIFF = f"""{_RATED}
SELECT tariff, decile, sum(exposure) AS exposure, sum(y * exposure) AS actual_loss, sum(price * exposure) AS pred_loss,
    actual_loss / sum(exposure) AS actual_pp, pred_loss / sum(exposure) AS pred_pp,
    {_lift("y")} AS actual_lift, {_lift("price")} AS pred_lift,
    sum(actual_loss) OVER w / sum(sum(exposure)) OVER w AS portfolio_actual_pp,
    sum(pred_loss) OVER w / sum(sum(exposure)) OVER w AS portfolio_pred_pp
FROM (
    SELECT *, {_decile("price", "PARTITION BY tariff")} AS decile FROM priced WHERE exposure > 0 AND price IS NOT NULL)
GROUP BY tariff, decile WINDOW w AS (PARTITION BY tariff)"""

DOUBLE_LIFT = f"""{_RATED}
SELECT decile, count(*) AS policy_count, sum(exposure) AS exposure, {_lift("y")} AS actual_lift,
    {_lift("current_premium")} AS current_lift, {_lift("new_premium")} AS new_lift
FROM (
    SELECT *, {_decile("new_premium / current_premium")} AS decile
    FROM rated WHERE exposure > 0 AND current_premium > 0 AND new_premium IS NOT NULL)
GROUP BY decile WINDOW w AS ()"""

LORENZ_CURVE = f"""{_RATED}
SELECT position, idpol, p_dist, l_dist FROM {_curve("current_premium", "new_premium")} UNION ALL SELECT 0, NULL, 0, 0"""

GINI_MATRIX = _RATED + " UNION ALL ".join(
    f"""SELECT '{baseline}' AS baseline, '{challenger}' AS challenger, count(*) AS policy_count,
        1 - sum(twice_area) AS gini
    FROM {_curve(baseline, challenger)}"""
    for baseline in ("flat", "current_premium", "new_premium", "banded_premium")
    for challenger in TARIFFS
    if challenger != baseline
)

GINI_BY_REGION = f"""{_RATED}
SELECT curve AS region, count(*) AS policy_count, 1 - sum(twice_area) AS gini
FROM {_curve("current_premium", "new_premium", "coalesce(region, 'NA')")} GROUP BY curve"""

ACTUAL_VS_EXPECTED = f"""{_RATED}
SELECT factor, level, sum(exposure) AS exposure, sum(loss) AS actual_loss,
    sum(current_premium * exposure) AS current_expected, sum(new_premium * exposure) AS new_expected,
    actual_loss / nullif(current_expected, 0) AS current_ratio, actual_loss / nullif(new_expected, 0) AS new_ratio
FROM ({union("SELECT '$' AS factor, coalesce($, 'NA') AS level, * FROM rated", TEXT)})
WHERE exposure > 0 AND current_premium IS NOT NULL AND new_premium IS NOT NULL GROUP BY factor, level"""

TWEEDIE_LOSSES = f"""{_RATED},
grid AS ({union("SELECT '$' AS tariff, unnest(range(120, 195, 5)) / 100 AS p", TARIFFS)})
SELECT tariff, round(100 * p)::INT AS power_percent, count(price) AS policy_count,
    sum(exposure * (y * pow(price, 1 - p) / (p - 1) + pow(price, 2 - p) / (2 - p))) / nullif(sum(exposure), 0) AS loss
FROM grid LEFT JOIN (FROM priced WHERE price > 0) USING (tariff) GROUP BY tariff, p"""
