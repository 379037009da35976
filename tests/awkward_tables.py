"""A small test portfolio of edge cases. All values, including the malformed text, are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from tests.support import write_rows

HOT_POLICY_KEY = 2**40

AREAS = ["A", "B", "a", "", "NA", None]
BRANDS = ["M1", "M10", "M2", "__MISSING__", None]
FUELS = ["Diesel", "Diesel ", 'it\'s \\ "odd"']
REGIONS = ["École", "E\u0301cole", "Z", "Ａ", "\U0001f697", None]
AMOUNTS = [
    None,
    0.0,
    1.0,
    250.5,
    10_000.0,
    25_000.01,
    999_999.0,
    1_000_000.0,
    3_500_000.0,
]
NUMBER_TEXTS = [
    None,
    "",
    " ",
    "7",
    " 12 ",
    "+9",
    "-3",
    "1e2",
    "1e999",
    ".5",
    "5.",
    ".",
    "5d",
    "12,5",
    "NaN",
    "inf",
]
NUMBER_TEXTS += ["４", "0x1p3", "7\n", "\t7", "1_0", "9" * 400]
MALFORMED_POLICY_LINES = [
    "",
    " ",
    "idpol,claimnb",
    "idpol",
    "," * 11,
    "," * 5000,
    "1,0,0.5,A,4,1,30,50,M1,Diesel,10",
    "1,0,0,5,A,4,1,30,50,M1,Diesel,10,Z",
    "1,1.0,0.5,A,4,1,30,50,M1,Diesel,10,Z",
    "1,0,NaN,A,4,1,30,50,M1,Diesel,10,Z",
    "1,0,1e999,A,4,1,30,50,M1,Diesel,10,Z",
    "1,0,0.5,A, 4,1,30,50,M1,Diesel,10,Z",
    "1,0,0.5,A,2147483648,1,30,50,M1,Diesel,10,Z",
    "9223372036854775808,0,0.5,A,4,1,30,50,M1,Diesel,10,Z",
    ",x,0.5,A,4,1,30,50,M1,Diesel,10,Z",
    "1,,0.5,A,4,1,30,50,M1,Diesel,10,Z",
]
VALID_POLICY_LINES = [
    "1,2,0.5,A,4,1,30,50,M1,Diesel,10,Z",
    "1,2,0.5,A,4,1,30,50,M1,Diesel,10,Z",
    "+002,0,0,,,,,,,,,",
    '-3,1,1E-2, a ,-2147483648,2147483647,30,50,"M1",Diesel ,10,École',
    "9223372036854775807,1,.5,A,4,1,30,50,M1,Diesel,10,Z",
]
CLAIM_LINES = [
    "idpol,claimamount",
    "1,5",
    "1,5",
    "1,",
    "1,2e6",
    "2,7.",
    "99,1",
    ",1",
    "1",
    "1,2,3",
    "1,Infinity",
    "1,5f",
]

# Covers null fields, missing nodes and a tree without a root.
TREES = [
    (0, 1, None, None, None, None, 5.0),
    (1, 1, "area", None, ["A", "", None], True, 9.0),
    (1, 2, "vehage", 2.0, None, True, None),
    (1, 3, "region", None, None, None, None),
    (1, 4, None, None, None, None, 0.25),
    (1, 5, None, 1.0, None, None, None),
    (1, 6, None, None, None, None, 0.5),
    (1, 7, None, None, None, None, -0.125),
    (2, 1, "density", None, None, None, None),
    (2, 2, None, None, None, None, 1.0),
    (2, 3, "vehbrand", None, ["__MISSING__", "M10"], False, None),
    (2, 6, None, None, None, None, 0.0625),
    (3, 2, None, None, None, None, 3.0),
]


def _random_policy(choice, idpol):
    base_fields = (idpol, choice([0, 0, 1, 2]), choice([0.0, 0.1, 0.1, 0.5, 1.0, 1.0]))
    return (
        *base_fields,
        choice(AREAS),
        5,
        choice([None, 0, 1, 2, 99]),
        choice(range(18, 90)),
    ) + (
        choice([50, 50, 50, 60, 230]),
        choice(BRANDS),
        choice(FUELS),
        choice([None, -4, 1, 700, 30_000]),
        choice(REGIONS),
    )


def write_edge_case_tables(folder):
    choice = random.Random(5).choice
    start = datetime(2026, 1, 1, tzinfo=UTC)
    keys = [-1, *range(1, 160), HOT_POLICY_KEY]
    holdout_keys = range(150, 220)
    claimant_keys = [*keys[::3], 9_999, *[HOT_POLICY_KEY] * 30]
    policies = [_random_policy(choice, key) for key in keys[:-1]] + [
        (HOT_POLICY_KEY, 40, 60.0, *_random_policy(choice, HOT_POLICY_KEY)[3:])
    ]

    periods = [
        (
            key,
            choice([None, 0, 0, 1, 3]),
            choice([None, 0.0, 0.1, 0.2, -0.3, 1.0]),
            *_random_policy(choice, key)[3:],
        )
        for key in [*keys, *keys, *[HOT_POLICY_KEY] * 150]
    ]
    periods += [
        (777, 1, exposure, "cancelled", 5, 1, 30, 50, "gone", None, 1, None)
        for exposure in (0.1, 0.2, -0.3)
    ]
    periods = [
        (*row, date(2020, 1 + row[0] % 3, choice([1, 28])), start) for row in periods
    ]
    late_claims = [
        (
            n,
            choice(claimant_keys),
            choice(AMOUNTS),
            start - timedelta(days=choice([0, 400])),
        )
        for n in range(60)
    ]
    quotes = [
        (n, start + timedelta(microseconds=n))
        + tuple(
            choice([*levels, "unknown", "x" * 5000])
            for levels in (AREAS, BRANDS, [*FUELS, None], REGIONS)
        )
        + tuple(choice(NUMBER_TEXTS) for _ in range(5))
        for n in range(120)
    ]
    prices = [None, 0.0, 100.0, 100.0, 150.0, 300.0]

    tables = {
        "policies": policies,
        "claims": [(choice(claimant_keys), choice(AMOUNTS)) for _ in range(200)],
        "holdout_policies": [_random_policy(choice, key) for key in holdout_keys],
        "holdout_claims": [(choice(holdout_keys), choice(AMOUNTS)) for _ in range(40)],
        "policy_periods": periods + periods[:20],
        "premiums": [
            (
                key,
                choice(prices),
                choice(prices),
                choice(prices),
                choice([*prices, -50.0]),
            )
            for key in [*keys[5:], 8_888]
        ],
        "late_claims": late_claims + late_claims[::4],
        "quotes": quotes + quotes[::5],
        "policy_lines": [
            (n, f"p{n % 2}.csv", line)
            for n, line in enumerate(MALFORMED_POLICY_LINES + VALID_POLICY_LINES)
        ],
        "claim_lines": [(n, "c.csv", line) for n, line in enumerate(CLAIM_LINES)],
        "tariff_trees": TREES,
    }
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
