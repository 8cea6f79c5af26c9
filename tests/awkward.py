"""Generate a small dataset with many edge cases.

All data, including the deliberately corrupted text, is synthetic.
"""

import random
from datetime import timedelta

from onblock.schemas import (
    COUNT_COLUMNS,
    LAYER_TABLES,
    MEASURES,
    MINUTE_COLUMNS,
    REPORT_COLUMNS,
)
from tests.rows import at, make_file_lines

MAX_INT = 2**31 - 1

CARRIERS = [
    "AA",
    "AA",
    " aa ",
    "BB",
    "bb",
    "é1",
    "CC\t",
    "",
    " ",
    None,
    "Ａ",
    "\U0001f6eb",
]
AIRPORTS = ["XXX", "XXX", "YYY", "xxx", "XXX ", "ZZZ", "Ü/=%", "", " ", None, "L" * 300]
NAMES = [
    "Alpha",
    " alpha ",
    "Beta, Inc.",
    'The "Old" Field',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "#hash",
    "null",
    " Zürich ",
    "\U0001f6eb" * 60,
    "long " * 400,
    "",
    "  ",
    None,
]
YEARS = [
    1999,
    2000,
    2000,
    2004,
    2005,
    2005,
    98,
    999,
    1000,
    9999,
    10000,
    -1,
    MAX_INT,
    None,
]
MONTHS = [1, 1, 2, 2, 3, 12, 0, 13, 123, -MAX_INT, None]
COUNTS = [0, 0, 1, 2, 3, 5, 10, 10, 20, 2000, -4, MAX_INT, None]
MINUTES = [0.0, -0.0, 7.5, 14.75, 15.0, 60.0, 300.0, 1e7, -30.0, None]


def _make_edge_case_report(rng: random.Random) -> dict:
    return {
        "year": rng.choice(YEARS),
        "month": rng.choice(MONTHS),
        "carrier": rng.choice(CARRIERS),
        "carrier_name": rng.choice(NAMES),
        "airport": rng.choice(AIRPORTS),
        "airport_name": rng.choice(NAMES),
        **{column: rng.choice(COUNTS) for column in COUNT_COLUMNS},
        **{column: rng.choice(MINUTES) for column in MINUTE_COLUMNS},
    }


def _make_regular_reports(rng: random.Random, years: range) -> list[dict]:
    """Generate long monthly series with gaps and many tied rates. Carrier DD's rate is constant."""
    return [
        {
            **_make_edge_case_report(rng),
            "year": year,
            "month": month,
            "carrier": carrier,
            "airport": airport,
            "airport_name": rng.choice(
                [f"{airport} {year // 2}"] * 5 + [airport, None]
            ),
            "arr_flights": (
                10 if carrier == "DD" else rng.choice([0, 10, 10, 20, 30, 600])
            ),
            "arr_del15": (
                1 if carrier == "DD" else rng.choice([0, 1, 2, 2, 3, 10, None])
            ),
        }
        for carrier in ("AA", "BB", "DD")
        for airport in ("PPP", "QQQ")
        for year in years
        for month in range(1, 13)
        if rng.random() < 0.9
    ]


def _add_near_duplicates(rng: random.Random, reports: list[dict]) -> list[dict]:
    changes = [
        {},
        {},
        {"carrier_name": "other"},
        {"arr_flights": 7},
        {"arr_delay": -0.0},
    ]
    changes += [{"arr_delay": 0.0}, {"carrier": "AA"}, {"carrier": "aa"}]
    duplicates = [
        {**report, **change} for report in rng.sample(reports, 15) for change in changes
    ]
    return rng.sample(reports + duplicates, len(reports) + len(duplicates))


def _make_feed(rng: random.Random, raw_reports: list[dict]) -> list[dict]:
    timestamps = [
        at(f"2006-{month:02}-01") + timedelta(microseconds=offset)
        for month in range(1, 13)
        for offset in (-1, 0, 86_400_000_000)
    ]
    lags = [
        timedelta(seconds=lag)
        for lag in (0, 0.5, -0.5, 86_400, 86_400.000001, 3_456_000)
    ]
    reports = rng.sample(raw_reports, 60) + _make_regular_reports(
        rng, range(2006, 2007)
    )
    deliveries = []
    for delivery_id, report in enumerate(_add_near_duplicates(rng, reports), -5):
        filed_at = rng.choice(timestamps)
        timing = {"filed_at": filed_at, "received_at": filed_at + rng.choice(lags)}
        withdrawn = rng.random() < 0.2
        deliveries.append(
            {**report, **timing, "delivery_id": delivery_id, "withdrawn": withdrawn}
        )
    return deliveries + rng.sample(deliveries, 30)


def _make_landing_lines(rng: random.Random) -> list[dict]:
    edge_cases = [
        '""',
        '"7"',
        " 7",
        "+7",
        "-0",
        "007",
        "7.",
        ".5",
        "1e3",
        "1.5",
        "٣",
        "n/a",
    ]
    edge_cases += [
        "999999999",
        "2147483648",
        "9223372036854775808",
        'a"b',
        '"a"b',
        '"a',
        "a,b",
    ]

    def format_field(value: object) -> str:
        if rng.random() < 0.02:
            return rng.choice(edge_cases)
        text = "" if value in (None, MAX_INT) else " ".join(str(value).splitlines())
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    def make_csv(name: str, header: list[str], start: int = 1) -> list[dict]:
        columns = [column.strip('" ').lower() for column in header]
        reports = [_make_edge_case_report(rng) for _ in range(25)]
        records = [
            ",".join(format_field(row.get(column)) for column in columns)
            for row in reports
        ]
        bad_lines = [
            "",
            " ",
            records[0],
            records[1][:30],
            ",".join(header),
            "End of export",
        ]
        return make_file_lines(name, [",".join(header), *records, *bad_lines], start)

    return [
        *make_csv("plain.csv", REPORT_COLUMNS),
        *make_csv(
            "a b+c%20=d.csv",
            [f" {column.upper()} " for column in REPORT_COLUMNS],
            start=-3,
        ),
        *make_csv(
            "_moved.csv",
            [f'"{name}"' for name in reversed(REPORT_COLUMNS)],
            start=99_990,
        ),
        *make_csv("sub/extra.csv", [*REPORT_COLUMNS, "note", "", "arr_flights"]),
        *make_csv("minutes_only.csv", MINUTE_COLUMNS),
        *make_csv("incomplete.csv", REPORT_COLUMNS[:-1]),
        *make_csv("broken_header.csv", [*REPORT_COLUMNS, '"open']),
        *make_file_lines("header_only.csv", [",".join(REPORT_COLUMNS)]),
        *make_file_lines("blank_header.csv", ["", "1", "1,2"]),
    ]


def _make_prior_star(rng: random.Random) -> dict[str, list[dict]]:
    ids = [3, 1, 8, -2, 2**40, 21]
    codes = {
        "carrier": ["AA", "AA", "bb", None, "BB", "OLD"],
        "airport": ["XXX", "YYY", "XXX", "", None, "xxx"],
    }
    dim_tables = {
        f"prior_dim_{dim}": [
            {f"{dim}_id": member_id, dim: code, f"{dim}_name": rng.choice(NAMES)}
            for member_id, code in zip(ids, codes[dim], strict=True)
        ]
        for dim in codes
    }
    reports = [_make_edge_case_report(rng) for _ in range(30)]
    foreign_keys = [*ids[:-1], None, 5, 2**40 + 1]
    facts = [
        {
            **{column: report[column] for column in ("year", "month", *MEASURES)},
            "flight_id": 7 * index - 20,
            "carrier_id": rng.choice(foreign_keys),
            "airport_id": rng.choice(foreign_keys),
        }
        for index, report in enumerate(rng.choices(reports, k=300))
    ]
    return {**dim_tables, "prior_fact": facts + rng.sample(facts, 20)}


def _inject_drift(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return a copy with random drops, duplicates, string changes and value swaps outside 2003."""
    drifted = []
    for row in rows:
        normalized = {
            k: v.upper().rstrip() or None for k, v in row.items() if isinstance(v, str)
        }
        swapped = {"nas_ct": row.get("weather_ct"), "weather_ct": row.get("nas_ct")}
        variants = [[], [row, row], [row | normalized], [row | swapped]]
        drifted += (
            rng.choice(variants)
            if row.get("year") != 2003 and rng.random() < 0.2
            else [row]
        )
    return drifted


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    edge_cases = [_make_edge_case_report(rng) for _ in range(400)]
    raw = _add_near_duplicates(
        rng, edge_cases + _make_regular_reports(rng, range(2002, 2006))
    )
    base = {
        "raw_dataset": raw,
        "carrier_lookup": [
            {"carrier": rng.choice(CARRIERS), "carrier_name": rng.choice(NAMES)}
            for _ in range(10)
        ],
        "airport_lookup": [
            {
                "iso_country": rng.choice(["zz", "ZZ ", "YY", "", None]),
                "name": rng.choice(NAMES),
                "iata_code": rng.choice([*AIRPORTS, "ppp"]),
            }
            for _ in range(12)
        ],
        "report_feed": _make_feed(rng, raw),
        "landing_lines": _make_landing_lines(rng),
        **_make_prior_star(rng),
    }
    mirrors = {
        f"mirror_{name}": _inject_drift(rng, base[name])
        for name in LAYER_TABLES["bronze"]
    }
    return base | mirrors
