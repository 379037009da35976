"""DuckDB reference SQL for the results of the queries in ``streams`` after all input has been processed."""

from ratesmith.queries.mart_sql import CLAIM_TOTALS
from ratesmith.queries.shared_sql import (
    CAPPED_AMOUNTS,
    MART_FIGURES,
    NUMERIC,
    TEXT,
    TREE_MARGINS,
    expand_template,
    losses,
    parse_number,
    safe_divide,
)

CAPPED_LATE_CLAIMS = f"SELECT DISTINCT claim_id, idpol, reported_at, claimamount, {CAPPED_AMOUNTS} FROM late_claims"

RUNNING_CLAIM_TOTALS = f"""
SELECT idpol, claim_rows, claimamount, claimamount_capped_100k, claimamount_capped_1mil FROM ({CLAIM_TOTALS})"""

MART_WITH_LATE_CLAIMS = f"""
WITH late AS (SELECT DISTINCT * FROM late_claims),
all_claims AS (SELECT idpol, claimamount FROM claims UNION ALL SELECT idpol, claimamount FROM late),
recounted AS (
    SELECT idpol, claimnb + count(claim_id) AS claimnb, exposure
    FROM policies LEFT JOIN late USING (idpol) GROUP BY idpol, claimnb, exposure)
SELECT idpol, {MART_FIGURES} FROM {losses("recounted", "all_claims")}"""

PURE_PREMIUM_BY_REGION = f"""
SELECT coalesce(region, 'NA') AS region, sum(exposure) AS exposure, coalesce(sum(claim_rows), 0)::BIGINT AS claim_rows,
    coalesce(sum(claimamount_capped_1mil), 0) AS loss, {safe_divide("loss", "sum(exposure)")} AS pure_premium
FROM policies LEFT JOIN ({CLAIM_TOTALS}) USING (idpol) GROUP BY 1"""

MONTHLY_FREQUENCY = f"""
SELECT *, {safe_divide("claimnb", "exposure")} AS frequency, {safe_divide("sqrt(claimnb)", "exposure")} AS std_error
FROM (
    SELECT date_trunc('month', period_start)::DATE AS cover_month, coalesce(area, 'NA') AS area,
        count(*) AS period_rows, coalesce(sum(claimnb), 0)::BIGINT AS claimnb,
        round(coalesce(sum(exposure), 0), 6) AS exposure
    FROM policy_periods GROUP BY 1, 2)"""

QUOTE_TREE_PRICES = f"""
WITH RECURSIVE risks AS (
    SELECT DISTINCT quote_id AS id, quoted_at, {expand_template("$", TEXT)}, {expand_template(f"coalesce({parse_number('$')}, 0) AS $", NUMERIC)}
    FROM quotes),
{TREE_MARGINS}
SELECT id AS quote_id, quoted_at, exp(margin) AS prediction FROM margins JOIN risks USING (id)"""
