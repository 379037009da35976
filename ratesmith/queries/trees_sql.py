"""DuckDB reference SQL for the queries in ``trees`` that do not require model training."""

from ratesmith.queries.shared_sql import (
    NUMERIC,
    TEXT,
    TREE_MARGINS,
    expand_template,
    losses,
    union,
)

_NUMERIC_SPLITS = """SELECT '$' AS factor, coalesce($, 0)::DOUBLE AS threshold, NULL::VARCHAR AS level,
        sum(sum(g)) OVER below AS gl, sum(sum(h)) OVER below AS hl,
        sum(sum(g)) OVER () AS gt, sum(sum(h)) OVER () AS ht
    FROM derivatives GROUP BY threshold
    WINDOW below AS (ORDER BY threshold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) QUALIFY gl IS NOT NULL"""
_TEXT_SPLITS = """SELECT '$', NULL, coalesce($, '__MISSING__') AS level, sum(g), sum(h),
        sum(sum(g)) OVER (), sum(sum(h)) OVER ()
    FROM derivatives GROUP BY level QUALIFY count(*) OVER () > 1"""

BEST_STUMPS = f"""
WITH started AS (SELECT *, sum(exposure * y) OVER () / nullif(sum(exposure) OVER (), 0) AS m FROM {losses()}),
derivatives AS (
    SELECT *, exposure * (m - y) / sqrt(m) AS g, exposure * (m + y) / (2 * sqrt(m)) AS h FROM started WHERE m > 0),
splits AS ({union(f"({_NUMERIC_SPLITS})", NUMERIC)} UNION ALL {union(f"({_TEXT_SPLITS})", TEXT)})
SELECT factor, threshold, level,
    gl * gl / (hl + 1) + (gt - gl) * (gt - gl) / (ht - hl + 1) - gt * gt / (ht + 1) AS gain,
    -gl / (hl + 1) AS left_leaf, -(gt - gl) / (ht - hl + 1) AS right_leaf
FROM splits QUALIFY row_number() OVER (PARTITION BY factor ORDER BY round(gain, 6) DESC, threshold, level) = 1"""

STORED_TREE_PRICES = f"""
WITH RECURSIVE risks AS (SELECT idpol AS id, {expand_template("$", TEXT)}, {expand_template("coalesce($, 0) AS $", NUMERIC)} FROM policies),
{TREE_MARGINS}
SELECT id AS idpol, margin, exp(margin) AS prediction FROM margins"""
