"""DuckDB reference SQL for the queries in ``splits`` that do not use random sampling."""

from ratesmith.queries.shared_sql import IN_BIN, QUANTILE_EDGES

POLICY_FREQUENCY = """
SELECT *, claimnb / exposure AS frequency
FROM (
    SELECT idpol, count(*) AS period_rows, coalesce(sum(claimnb), 0)::BIGINT AS claimnb,
        round(sum(exposure), 6) AS exposure
    FROM policy_periods GROUP BY idpol)
WHERE exposure > 0"""

FREQUENCY_STRATA = f"""
WITH sample AS (SELECT 'frequency' AS factor, frequency AS x, * FROM ({POLICY_FREQUENCY})),
steps AS (SELECT factor, unnest(range(2, least(10, count(DISTINCT x)) + 1)) AS q FROM sample GROUP BY factor),
{QUANTILE_EDGES},
sizes AS (SELECT q, bin, count(x) AS n FROM bins LEFT JOIN sample ON {IN_BIN} GROUP BY q, bin),
valid AS (SELECT q FROM sizes GROUP BY q HAVING count(*) >= 2 AND min(n) >= 5)
SELECT idpol, frequency, coalesce(bin - 1, (claimnb > 0)::INT)::INT AS stratum, q::INT AS quantiles_used
FROM sample LEFT JOIN (FROM bins WHERE q = (SELECT max(q) FROM valid)) bins ON {IN_BIN}"""
