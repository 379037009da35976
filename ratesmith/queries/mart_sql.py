"""DuckDB reference SQL for the queries in ``mart``."""

from ratesmith.queries.shared_sql import (
    CAPPED_AMOUNTS,
    CAPS,
    NUMERIC,
    TEXT,
    expand_template,
    losses,
    safe_divide,
    union,
)

CAPPED_CLAIMS = f"SELECT idpol, claimamount, {CAPPED_AMOUNTS} FROM claims"

CLAIM_TOTALS = f"""
SELECT idpol, count(*) AS claim_rows, coalesce(sum(claimamount), 0) AS claimamount,
    {expand_template("coalesce(sum(claimamount_capped_$), 0) AS claimamount_capped_$", CAPS)}
FROM ({CAPPED_CLAIMS}) GROUP BY idpol"""

POLICY_MART = f"""
SELECT *, {safe_divide("claimnb", "exposure")} AS frequency,
    {safe_divide("claimamount", "claimnb")} AS severity_uncapped,
    {expand_template(safe_divide("claimamount_capped_$", "claimnb") + " AS severity_capped_$", CAPS)},
    {safe_divide("claimamount", "exposure")} AS pure_premium_uncapped,
    {expand_template(safe_divide("claimamount_capped_$", "exposure") + " AS pure_premium_capped_$", CAPS)}
FROM (
    SELECT policies.*, coalesce(claimamount, 0) AS claimamount,
        {expand_template("coalesce(claimamount_capped_$, 0) AS claimamount_capped_$", CAPS)}
    FROM policies LEFT JOIN ({CLAIM_TOTALS}) USING (idpol))"""

_BY_SCENARIO = f"""
WITH mart AS ({POLICY_MART}),
scenarios AS (
    SELECT *, 'uncapped' AS cap_label, claimamount AS loss FROM mart
    UNION ALL {union("SELECT *, upper('$'), claimamount_capped_$ FROM mart", CAPS)})"""

REQUESTED_LOSSES = f"""{_BY_SCENARIO}
SELECT idpol, cap_label, loss FROM scenarios WHERE cap_label IN ('uncapped', '100K', '25K', '1MIL', '2MIL')"""

FIRST_POLICIES = f"""
SELECT COLUMNS(lambda name: name NOT LIKE '%\\_capped\\_%' ESCAPE '\\') FROM ({POLICY_MART}) ORDER BY idpol LIMIT 5"""

LARGEST_PURE_PREMIUMS = f"""
SELECT row_number() OVER (ORDER BY {safe_divide("uncapped", "exposure")} DESC, idpol)::INT AS position, idpol, exposure,
    uncapped AS loss, (SELECT max(claimamount) FROM claims WHERE claims.idpol = l.idpol) AS largest_claim,
    {safe_divide("uncapped", "exposure")} AS pure_premium, y AS pure_premium_capped_1mil
FROM {losses()} l QUALIFY position <= 20"""

CLAIM_COUNT_ISSUES = """
SELECT idpol, CASE WHEN claimnb IS NULL THEN 'no_policy' WHEN n < claimnb THEN 'missing_rows' ELSE 'extra_rows' END
    AS issue, claimnb, n AS claim_rows, loss
FROM (
    SELECT idpol, claimnb, count(claims.idpol) AS n, coalesce(sum(claimamount), 0) AS loss
    FROM policies FULL JOIN claims USING (idpol) GROUP BY ALL)
WHERE claimnb IS DISTINCT FROM n"""

KEY_UNIQUENESS = union(
    """SELECT '$' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
        repeated_keys = 0 AS is_unique
    FROM (SELECT count(*) AS n FROM $ GROUP BY idpol)""",
    ("policies", "claims", "policy_periods"),
)

MART_PROFILE = f"""
WITH mart AS ({POLICY_MART})
SELECT column_name, replace(replace(lower(kind), 'varchar', 'string'), 'integer', 'int') AS data_type,
    (SELECT count(*) FROM mart) AS row_count, non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM mart) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
JOIN (UNPIVOT (SELECT typeof(min(COLUMNS(*))) FROM mart) ON COLUMNS(*) INTO NAME column_name VALUE kind)
USING (column_name)"""

NUMERIC_SUMMARY = f"""
SELECT column_name, count(x) AS non_null, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (SELECT COLUMNS(* EXCLUDE ({expand_template("$", TEXT)}))::DOUBLE FROM ({POLICY_MART}))
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""

CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS factor_a, '{b}' AS factor_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM policies WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in NUMERIC
    for b in NUMERIC
)

PORTFOLIO_METRICS = f"""
SELECT *, {safe_divide("claimnb", "exposure")} AS frequency, {safe_divide("loss", "claimnb")} AS severity,
    {safe_divide("loss", "exposure")} AS pure_premium
FROM (
    SELECT count(*) AS policy_count, coalesce(sum(exposure), 0) AS exposure,
        coalesce(sum(claimnb), 0)::BIGINT AS claimnb, coalesce(sum(uncapped), 0) AS loss
    FROM {losses()})"""

_CAP_AMOUNT = (
    "CASE cap_label "
    + " ".join(f"WHEN upper('{label}') THEN {cap}" for label, cap in CAPS.items())
    + " END"
)

CAP_SCENARIOS = f"""{_BY_SCENARIO}
SELECT cap_label,
    (SELECT count(*) FROM claims SEMI JOIN policies USING (idpol) WHERE claimamount > {_CAP_AMOUNT}) AS claims_over,
    sum(loss) AS loss, {safe_divide("sum(loss)", "sum(claimamount)")} AS retained_share,
    {safe_divide("sum(loss)", "sum(claimnb)")} AS severity, {safe_divide("sum(loss)", "sum(exposure)")} AS pure_premium,
    stddev_samp({safe_divide("loss", "exposure")}) AS pure_premium_std
FROM scenarios GROUP BY cap_label"""

RELATIVITIES_BY_CAP = f"""{_BY_SCENARIO}
SELECT factor, level, cap_label, sum(exposure) AS exposure, sum(loss) AS loss,
    {safe_divide("sum(loss)", "sum(exposure)")} AS pure_premium,
    pure_premium / nullif({safe_divide("sum(sum(loss)) OVER w", "sum(sum(exposure)) OVER w")}, 0) AS relativity
FROM ({union("SELECT '$' AS factor, coalesce($, 'NA') AS level, cap_label, exposure, loss FROM scenarios", TEXT)})
GROUP BY factor, level, cap_label WINDOW w AS (PARTITION BY factor, cap_label)"""
