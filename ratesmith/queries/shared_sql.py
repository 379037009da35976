"""Shared DuckDB SQL fragments. Constants are redefined here so that the library's values are checked independently."""

from collections.abc import Iterable

TEXT = ("area", "vehbrand", "vehgas", "region")
NUMERIC = ("vehpower", "vehage", "drivage", "bonusmalus", "density")
TARIFFS = ("current_premium", "new_premium", "banded_premium", "additive_premium")
CAPS = (
    {"1": 1, "10k": 10_000, "25k": 25_000, "50k": 50_000}
    | {f"{hundreds}00k": hundreds * 100_000 for hundreds in range(1, 10)}
    | {"1mil": 1_000_000, "2mil": 2_000_000}
)

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    return separator.join(template.replace("$", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    return expand_template(template, names, " UNION ALL ")


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def capped_amount(cap: int | str) -> str:
    return f"CASE WHEN claimamount > {cap} THEN {cap} ELSE claimamount END"


def parse_number(column: str) -> str:
    cast_expr = f"try_cast({column} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, ' *{DECIMAL} *') AND isfinite({cast_expr}) THEN {cast_expr} END"


def losses(
    policies_table: str = "policies", claims_table: str = "claims", cap: int = 1_000_000
) -> str:
    """Build a subquery of policies with their ``uncapped`` loss, capped ``loss`` and target ``y``."""
    return f"""(
    SELECT p.*, coalesce(uncapped, 0) AS uncapped, coalesce(loss, 0) AS loss, {safe_divide("loss", "exposure")} AS y
    FROM {policies_table} p LEFT JOIN (
        SELECT idpol, sum(claimamount) AS uncapped, sum({capped_amount(cap)}) AS loss FROM {claims_table} GROUP BY idpol
    ) USING (idpol))"""


CAPPED_AMOUNTS = ", ".join(
    f"{capped_amount(cap)} AS claimamount_capped_{suffix}"
    for suffix, cap in CAPS.items()
)

MART_FIGURES = f"""claimnb, exposure, uncapped AS claimamount, loss AS claimamount_capped_1mil,
    {safe_divide("claimnb", "exposure")} AS frequency, {safe_divide("loss", "claimnb")} AS severity_capped_1mil,
    y AS pure_premium_capped_1mil"""

COMPLETE_CASE_FILTER = expand_template("$ IS NOT NULL", TEXT + NUMERIC, " AND ")

# CTEs that build right-closed bins between each factor's q-quantiles. Requires sample(factor, x) and steps(factor, q).
QUANTILE_EDGES = """
sorted AS (SELECT factor, list(x ORDER BY x) AS xs, count(*) AS n FROM sample WHERE x IS NOT NULL GROUP BY factor),
places AS (SELECT factor, q, unnest(range(q + 1)) AS k FROM steps),
edges AS (
    SELECT DISTINCT factor, q,
        xs[(n - 1) * k // q + 1]
        + (xs[((n - 1) * k + q - 1) // q + 1] - xs[(n - 1) * k // q + 1]) * (((n - 1) * k % q) / q) AS edge
    FROM places JOIN sorted USING (factor)),
bins AS (
    SELECT factor, q, row_number() OVER w AS bin, edge AS lower_edge, coalesce(lead(edge) OVER w, edge) AS upper_edge
    FROM edges WINDOW w AS (PARTITION BY factor, q ORDER BY edge)
    QUALIFY lead(edge) OVER w IS NOT NULL OR bin = 1)"""

IN_BIN = (
    "sample.factor = bins.factor AND x <= upper_edge AND (x > lower_edge OR bin = 1)"
)

# CTEs that sum each risk's leaf values over the stored trees. Requires risks(id, nine cleaned factors).
TREE_MARGINS = f"""
walk(id, tree_no, node_no) AS (
    SELECT id, unnest((SELECT list(DISTINCT tree_no) FROM tariff_trees)), 1::BIGINT FROM risks
    UNION ALL
    SELECT id, tree_no, 2 * node_no + CASE WHEN CASE feature
        {expand_template("WHEN '$' THEN $ < threshold", NUMERIC, " ")}
        {expand_template("WHEN '$' THEN if($ IS NULL, missing_left, list_contains(left_levels, $))", TEXT, " ")}
        END THEN 0 ELSE 1 END
    FROM walk JOIN tariff_trees USING (tree_no, node_no) JOIN risks USING (id) WHERE feature IS NOT NULL),
margins AS (
    SELECT id, coalesce(sum(leaf_value) FILTER (feature IS NULL), 0) AS margin
    FROM risks LEFT JOIN walk USING (id) LEFT JOIN tariff_trees USING (tree_no, node_no) GROUP BY id)"""
