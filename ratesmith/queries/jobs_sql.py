"""DuckDB reference SQL for the load and save queries in ``jobs``."""

from ratesmith.queries.shared_sql import (
    DECIMAL,
    MART_FIGURES,
    expand_template,
    losses,
    safe_divide,
    union,
)

_POLICY_FIELDS = {
    "idpol": "BIGINT",
    "claimnb": "BIGINT",
    "exposure": "DOUBLE",
    "area": "VARCHAR",
    "vehpower": "INT",
    "vehage": "INT",
    "drivage": "INT",
    "bonusmalus": "INT",
    "vehbrand": "VARCHAR",
    "vehgas": "VARCHAR",
    "density": "INT",
    "region": "VARCHAR",
}
_CLAIM_FIELDS = {"idpol": "BIGINT", "claimamount": "DOUBLE"}


def _safe_cast_sql(expr: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return f"nullif({expr}, '')"
    pattern = DECIMAL if sql_type == "DOUBLE" else "[+-]?[0-9]+"
    cast_expr = f"try_cast({expr} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _parse_lines_cte(
    table: str, fields: dict[str, str], required_fields: tuple[str, ...]
) -> str:
    raw_exprs = {name: f"parts[{index}]" for index, name in enumerate(fields, start=1)}
    return f"""parsed_{table} AS (
    SELECT line_id, file_name, raw_line, {", ".join(f"{_safe_cast_sql(raw_exprs[n], t)} AS {n}" for n, t in fields.items())},
        CASE WHEN raw_line = '' THEN 'empty'
            WHEN starts_with(raw_line, 'idpol,') THEN 'header'
            WHEN len(parts) <> {len(fields)} THEN 'field_count'
            WHEN {" OR ".join(f"({expr} <> '' AND {name} IS NULL)" for name, expr in raw_exprs.items())} THEN 'bad_number'
            WHEN {expand_template("$ IS NULL", required_fields, " OR ")} THEN 'missing_value'
            ELSE 'accepted' END AS outcome
    FROM (SELECT *, string_split(raw_line, ',') AS parts FROM {table})),
accepted_{table} AS (SELECT * EXCLUDE (raw_line, outcome) FROM parsed_{table} WHERE outcome = 'accepted')"""


_DELIVERIES = f"""WITH {_parse_lines_cte("policy_lines", _POLICY_FIELDS, ("idpol", "claimnb", "exposure"))},
{_parse_lines_cte("claim_lines", _CLAIM_FIELDS, ("idpol",))}
"""
_LINE_TABLES = ("policy_lines", "claim_lines")

ACCEPTED_POLICY_LINES = _DELIVERIES + "SELECT * FROM accepted_policy_lines"

ACCEPTED_CLAIM_LINES = _DELIVERIES + "SELECT * FROM accepted_claim_lines"

DELIVERED_MART = f"""{_DELIVERIES}
SELECT line_id, idpol, {MART_FIGURES} FROM {losses("accepted_policy_lines", "accepted_claim_lines")}"""

LINE_OUTCOMES = _DELIVERIES + union(
    """SELECT '$' AS table_name, file_name, outcome, count(*) AS line_count, min(line_id) AS first_line_id
    FROM parsed_$ GROUP BY ALL""",
    _LINE_TABLES,
)

REJECTED_LINES = _DELIVERIES + union(
    """SELECT '$' AS table_name, line_id, file_name, outcome AS reason, raw_line
    FROM parsed_$ WHERE outcome NOT IN ('empty', 'header', 'accepted')""",
    _LINE_TABLES,
)

CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT idpol) AS distinct_policies,
        {expand_template("count(*) - count($)", fields, " + ")} AS null_cells, coalesce(sum({amount}), 0) AS control_total
    FROM {table}"""
    for table, fields, amount in (
        ("policies", _POLICY_FIELDS, "exposure"),
        ("claims", _CLAIM_FIELDS, "claimamount"),
    )
)

SET_BALANCE = f"""
SELECT set_name, count(*) AS policy_count, sum(exposure) AS exposure, sum(claimnb)::BIGINT AS claimnb,
    sum(loss) AS loss, {safe_divide("sum(claimnb)", "sum(exposure)")} AS frequency,
    {safe_divide("sum(loss)", "sum(exposure)")} AS pure_premium,
    (SELECT count(*) FROM policies JOIN holdout_policies USING (idpol)) AS shared_policies
FROM (SELECT 'train' AS set_name, * FROM {losses()}
    UNION ALL SELECT 'test', * FROM {losses("holdout_policies", "holdout_claims")})
GROUP BY set_name"""
