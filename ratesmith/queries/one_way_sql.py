"""DuckDB reference SQL for the queries in ``one_way``."""

from ratesmith.queries.shared_sql import (
    IN_BIN,
    NUMERIC,
    QUANTILE_EDGES,
    TEXT,
    losses,
    safe_divide,
    union,
)

_LEVEL_RANK = (
    "(row_number() OVER (ORDER BY level = 'NA', level) - 1)::INT AS level_rank"
)


def _bands(metric: str, margin: str = "std_error") -> str:
    bounds = {"band_low": f"{metric} - {margin}", "band_high": f"{metric} + {margin}"}
    return ", ".join(
        f"CASE WHEN {bound} < 0 THEN 0 ELSE {bound} END AS {name}"
        for name, bound in bounds.items()
    )


def _standard_error(ratio_expr: str) -> str:
    return f"if(count({ratio_expr}) = 0, 0, stddev_samp({ratio_expr}) / sqrt(count({ratio_expr}))) AS std_error"


def _loss_one_way(factor: str, cap: int, metric: str, denominator: str) -> str:
    return f"""
SELECT coalesce({factor}, 'NA') AS level, {_LEVEL_RANK}, sum(exposure) AS exposure, sum(claimnb)::BIGINT AS claimnb,
    sum(loss) AS loss, count(*) FILTER ({denominator} <> 0) AS rated_policies,
    {safe_divide("sum(loss)", f"sum({denominator})")} AS {metric}, {_standard_error(f"loss / nullif({denominator}, 0)")},
    {_bands(metric)}, {safe_divide("sum(sum(loss)) OVER ()", f"sum(sum({denominator})) OVER ()")} AS portfolio_{metric}
FROM {losses(cap=cap)} GROUP BY level"""


SEVERITY_BY_REGION = _loss_one_way("region", 100_000, "severity", "claimnb")

PURE_PREMIUM_BY_AREA = _loss_one_way("area", 1_000_000, "pure_premium", "exposure")

FREQUENCY_BY_BRAND = f"""
SELECT level, {_LEVEL_RANK}, exposure, claimnb,
    if(round(exposure, 6) = 0, 0, claimnb / exposure) AS frequency,
    if(round(exposure, 6) = 0, 0, sqrt(claimnb) / exposure) AS std_error, {_bands("frequency")},
    if(round(sum(exposure) OVER (), 6) = 0, 0, sum(claimnb) OVER () / sum(exposure) OVER ()) AS portfolio_frequency
FROM (
    SELECT coalesce(vehbrand, 'NA') AS level, coalesce(sum(exposure), 0) AS exposure,
        coalesce(sum(claimnb), 0)::BIGINT AS claimnb
    FROM policy_periods GROUP BY level)"""

_BINNED = f"""
WITH rated AS {losses()},
sample AS ({union("SELECT '$' AS factor, $::DOUBLE AS x, exposure, claimnb, uncapped FROM rated", NUMERIC)}),
steps AS (SELECT factor, least(12, count(DISTINCT x)) AS q FROM sample GROUP BY factor),
{QUANTILE_EDGES},
binned AS (SELECT sample.*, lower_edge, upper_edge FROM sample LEFT JOIN bins ON {IN_BIN})"""

QUANTILE_BINS = f"""{_BINNED}
SELECT bins.factor, bin::INT AS bin, lower_edge, upper_edge, count(x) AS policy_count
FROM bins LEFT JOIN sample ON {IN_BIN} GROUP BY ALL"""

FREQUENCY_BANDS_BY_AGE = f"""{_BINNED},
levels AS (
    SELECT (row_number() OVER (ORDER BY lower_edge NULLS LAST) - 1)::INT AS level_rank, lower_edge, upper_edge,
        sum(exposure) AS exposure, sum(claimnb)::BIGINT AS claimnb,
        {safe_divide("sum(sum(claimnb)) OVER ()", "sum(sum(exposure)) OVER ()")} AS portfolio_metric
    FROM binned WHERE factor = 'drivage' GROUP BY lower_edge, upper_edge)
SELECT level_rank, band, lower_edge, upper_edge, exposure, claimnb, {safe_divide("claimnb", "exposure")} AS metric,
    {safe_divide("sqrt(claimnb)", "exposure")} AS std_error, {_bands("metric", "band * std_error")}, portfolio_metric
FROM (SELECT *, unnest([1, 2, 3]) AS band FROM levels)"""

PURE_PREMIUM_BY_EVERY_FACTOR = f"""{_BINNED},
levelled AS (
    SELECT *, if(x IS NULL, 'NA', NULL) AS level FROM binned UNION ALL BY NAME
    ({union("SELECT '$' AS factor, coalesce($, 'NA') AS level, exposure, claimnb, uncapped FROM rated", TEXT)}))
SELECT factor,
    (row_number() OVER (w ORDER BY level IS NOT DISTINCT FROM 'NA', lower_edge, level) - 1)::INT AS level_rank,
    level, lower_edge, upper_edge, sum(exposure) AS exposure, sum(claimnb)::BIGINT AS claimnb, sum(uncapped) AS loss,
    {safe_divide("sum(uncapped)", "sum(exposure)")} AS pure_premium, {_standard_error("uncapped / nullif(exposure, 0)")},
    {safe_divide("sum(sum(uncapped)) OVER w", "sum(sum(exposure)) OVER w")} AS portfolio_pure_premium
FROM levelled GROUP BY factor, level, lower_edge, upper_edge WINDOW w AS (PARTITION BY factor)"""

LEVEL_MIX = f"""
WITH sides AS (SELECT *, false AS held FROM policies UNION ALL SELECT *, true FROM holdout_policies)
SELECT factor, level, count(*) FILTER (NOT held) AS train_policies, count(*) FILTER (held) AS test_policies,
    {safe_divide("sum(exposure) FILTER (NOT held)", "(SELECT sum(exposure) FROM policies)")} AS train_share,
    {safe_divide("sum(exposure) FILTER (held)", "(SELECT sum(exposure) FROM holdout_policies)")} AS test_share,
    {safe_divide("sum(claimnb) FILTER (NOT held)", "sum(exposure) FILTER (NOT held)")} AS train_frequency,
    {safe_divide("sum(claimnb) FILTER (held)", "sum(exposure) FILTER (held)")} AS test_frequency,
    train_policies = 0 AS unseen
FROM ({union("SELECT '$' AS factor, coalesce($, 'NA') AS level, held, exposure, claimnb FROM sides", TEXT)})
GROUP BY factor, level"""
