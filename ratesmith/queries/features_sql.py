"""DuckDB reference SQL for the queries in ``features``."""

from ratesmith.queries.shared_sql import (
    COMPLETE_CASE_FILTER,
    NUMERIC,
    TEXT,
    expand_template,
    losses,
    parse_number,
    union,
)

CATEGORY_LEVELS = f"""
SELECT factor, level, (row_number() OVER (PARTITION BY factor ORDER BY level = '__MISSING__', level) - 1)::INT AS code,
    count(*) AS policy_count
FROM ({union("SELECT '$' AS factor, coalesce($, '__MISSING__') AS level FROM policies", TEXT)})
GROUP BY factor, level"""

TRAINING_FEATURES = f"""
SELECT idpol, {expand_template("coalesce($, '__MISSING__') AS $", TEXT)}, {expand_template("coalesce($, 0)::DOUBLE AS $", NUMERIC)},
    y, exposure AS weight, ln(sum(exposure * y) OVER () / greatest(sum(exposure) OVER (), 1e-12) + 1e-12) AS base_score
FROM {losses()}"""

_KNOWN_LEVEL = """CASE WHEN quotes.$ IN (SELECT $ FROM policies) THEN quotes.$
    WHEN EXISTS (FROM policies WHERE coalesce(policies.$, '__MISSING__') = '__MISSING__') THEN '__MISSING__' END AS $"""

CLEAN_QUOTES = f"""
SELECT quote_id, {expand_template(_KNOWN_LEVEL, TEXT)}, {expand_template(f"coalesce({parse_number('$')}, 0) AS $", NUMERIC)} FROM quotes"""

_AUDIT = """SELECT '$' AS factor, count(*) AS quote_count, count(*) FILTER ({}) AS usable_values,
    count(*) - count($) AS null_values, count($) - usable_values AS unusable_values
FROM (SELECT DISTINCT * FROM quotes)"""

QUOTE_VALUE_COUNTS = f"""{union(_AUDIT.format("$ IN (SELECT $ FROM policies)"), TEXT)}
UNION ALL {union(_AUDIT.format(f"{parse_number('$')} IS NOT NULL"), NUMERIC)}"""

_DUMMY_LEVELS = "(SELECT list(DISTINCT $ ORDER BY $)[2:] FROM complete)"

DESIGN_ROWS = f"""
WITH complete AS (FROM {losses()} WHERE {COMPLETE_CASE_FILTER})
SELECT idpol, y,
    ([1] || {expand_template("[if(level = $, 1, 0) FOR level IN $_levels]", TEXT, " || ")} || [{expand_template("$", NUMERIC)}])::DOUBLE[]
    AS features
FROM (SELECT *, {expand_template(_DUMMY_LEVELS + " AS $_levels", TEXT)} FROM complete)"""

DESIGN_TERMS = f"""
WITH complete AS (FROM policies WHERE {COMPLETE_CASE_FILTER})
SELECT (generate_subscripts(terms, 1) - 1)::INT AS position, unnest(terms) AS term
FROM (
    SELECT ['intercept'] || {expand_template("['$=' || level FOR level IN coalesce($_levels, [])]", TEXT, " || ")}
        || [{expand_template("'$'", NUMERIC)}] AS terms
    FROM (SELECT {expand_template(_DUMMY_LEVELS + " AS $_levels", TEXT)}))"""
