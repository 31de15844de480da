"""Generators for small tables covering the edge cases their data contracts allow.

All data is synthetic, and malformed values are intentional. Values are drawn from short lists,
so ties, duplicates and shared contact details are common. The data is also skewed: one key, one
batch and one file each account for a third of their table.
"""

import random
from datetime import datetime, timedelta

from cupel.schemas import RAW_COLUMNS

HOT_KEY = 77

NAMES = [
    *("Ada", " ada ", "Adam", "Ann", "Bo\t", "Ян", "Ann\N{LINE SEPARATOR}Lee"),
    *("\N{NO-BREAK SPACE}Zo\xeb", "Zoe\N{COMBINING DIAERESIS}"),
    # These two sort one way by code point and the other way in UTF-16.
    *("\N{GRINNING FACE}", "\N{HALFWIDTH WHITE CIRCLE}"),
]
MISSING_VALUES = [
    None,
    None,
    "",
    "  ",
    "n/a",
    "NULL",
    "Unknown",
    " UNKNOWN ",
    "un\N{KELVIN SIGN}nown",
    " ?",
]
PHONES = [
    "+44 (20) 7946-0001",
    "0044 20 79460002",
    "020/79460003",
    "+",
    "0",
    "1+2 x3",
    "１２３",
    "111 1111",
]
ADDRESSES = [
    "1 Main St",
    " 1  Main St\u0085",
    '"Mill, House", 2 Elm Rd',
    "3 Oak\nring twice",
    "x" * 9000,
]
CITIES = [
    "Paris",
    " paris",
    "PARIS",
    "Pariss",
    "Prais",
    "Köln",
    "Koln",
    "Ays",
    "a",
    "Springfield",
    "Nowhere",
]
COUNTRIES = ["France", "fr", " France", "Germany", "both", "USA", "Atlantis"]
TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 1, 30),
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2022, 1, 1),
    datetime(2025, 1, 1),
    datetime(2026, 1, 1),
    datetime(2099, 12, 31),
]
KEY_STRINGS = [
    *(
        None,
        "",
        " ",
        "7",
        " +007 ",
        "-0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
    ),
    *("9" * 40, "0" * 40 + "1", "9223372036854775807", "9223372036854775808"),
    *("12.0", "1e3", "1_0", "0x1", "１２", "\t5", "5\n", "+", "+-1", "- 1", "5L"),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "  ",
        "soon",
        "epoch",
        "2024-02-29",
        "2023-02-29",
        "1900-02-29",
        "2024-13-01",
    ),
    *(
        "0000-01-01",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59.999999",
    ),
    *(
        " 2021-03-14 02:30:00 ",
        "2021-03-14T02:30:00.5",
        "2024-01-01 24:00:00",
        "2024-1-1",
    ),
    *(
        "2024-01-01 23:59:60",
        "2024-01-01 10:00",
        "2024-01-01 10:00:00.",
        "2024-01-01\n",
    ),
    *(
        "2024-01-01 10:00:00.1234567",
        "2024-01-01T10:00:00Z",
        "2024-01-01Z",
        "2024-01-01t10:00:00",
    ),
    *(
        "2024-01-01 00:00:00+18:00",
        "2024-01-01 00:00:00+18:01",
        "2024-01-01 00:00:00.25-00:30",
    ),
    *(
        "0001-01-01 00:00:00+00:01",
        "9999-12-31 23:59:59-00:01",
        "2024-01-01 00:00:00+0100",
    ),
    *(
        "29.02.2024",
        "30.02.2024",
        "01.01.2024 23:59",
        "01.01.2024 24:00",
        "1.1.2024",
        "01.01.0000",
    ),
    *(
        "12345678",
        "123456789",
        "9999999999",
        "12345678901",
        "123456789012",
        "9999999999999",
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "raw_customer": _add_duplicates(
            rng, [_random_customer(rng) for _ in range(1800)], identical=400
        ),
        "customer_feed": generate_edge_case_feed(rng),
        "load_batch": generate_edge_case_loads(rng),
        "staged_customer": [
            {
                **_random_contact_fields(rng),
                "stage_id": n,
                "customer_id": rng.choice(KEY_STRINGS),
                "created_at": timestamp,
            }
            for n, timestamp in enumerate(TIMESTAMP_STRINGS * 4)
        ],
        "export_line": [
            (n, rng.choice(["a.csv", "b.csv", f"{n}.csv"]), _random_input_line(rng))
            for n in range(600)
        ],
        "prior_silver": [
            _random_silver_row(rng, key)
            for key in [-(2**40), 2**40, *rng.sample(range(-1, 900), 600)]
        ],
        "retired_key": _random_retired_keys(rng),
        "match_review": [
            (
                n,
                _key(rng) or 0,
                rng.randrange(900),
                datetime(2025, 1 + n % 12, 1),
                rng.choice([True, False, None]),
            )
            for n in range(200)
        ],
        "known_country": [
            ("France", "33", ["FR", "Both", None]),
            ("Germany", "49", ["BOTH"]),
            ("USA", "1", None),
            ("usa", "44", []),
        ],
        "known_city": [
            *(
                ("Paris", "France"),
                ("Paris", "USA"),
                ("Köln", "Germany"),
                ("KÖLN", "France"),
            ),
            *(("Ay", "France"), ("Springfield", "USA"), ("Parish", "Elsewhere")),
        ],
        "orders": [
            (
                n,
                _key(rng),
                rng.choice([" O ", "F", "", None]),
                rng.choice([1.5, float("nan"), None]),
                rng.choice([*TIMESTAMPS, None]),
                rng.choice([" 1-URGENT", "", None]),
            )
            for n in range(900)
        ],
        "events": [
            (
                rng.randrange(3),
                rng.choice([*TIMESTAMPS[:2], None]),
                rng.choice([*range(30), None]),
                rng.choice(["view", "View", "view ", None]),
                rng.choice([1.0, -2.0, float("nan"), float("inf"), None]),
                rng.choice(["{}", "😀", "￮", None]),
            )
            for _ in range(1500)
        ],
        "customer": [
            (key, rng.choice([" Ada ", "", None]), None) for key in range(0, 400, 7)
        ],
        "lineitem": [
            (
                rng.choice([5, rng.randrange(1000), rng.randrange(1000)]),
                rng.choice([1, 2, 3, None]),
                rng.choice([-0.0, float("nan"), None]),
                rng.choice([" R\t", None]),
                rng.choice([*TIMESTAMPS[:3], None]),
            )
            for _ in range(3000)
        ],
    }


def generate_edge_case_feed(rng: random.Random, size: int = 1500) -> list[dict]:
    """Generate unordered records, created in bursts with gaps both under and over 30 minutes."""
    feed = []
    for record_id in rng.sample(range(10 * size), size):
        record = _random_customer(rng)
        if rng.random() < 0.8:
            created_offset = timedelta(
                minutes=15 * rng.randrange(1500), microseconds=rng.randrange(2)
            )
            record["created_at"] = datetime(2026, 1, 10) + created_offset
        record["record_id"] = record_id
        record["batch_id"] = 1 if rng.random() < 1 / 3 else rng.randrange(2, 120)
        arrival_offset = timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 4]), minutes=20 * rng.randrange(6)
        )
        record["arrived_at"] = datetime(2026, 1, 18, 23) + arrival_offset
        feed.append(record)
    return _add_duplicates(rng, feed, identical=300)


def generate_edge_case_loads(rng: random.Random) -> list[tuple]:
    source_systems = ["shop", "shop", "Shop ", "Unknown", "", None]
    targets = [None, -1, 0, 1, 4, 8, 9, 10, 2**40]
    opened_at = datetime(2026, 1, 18, 23)
    other_batches = [
        (n, rng.choice(source_systems), opened_at, rng.choice(targets))
        for n in range(10, 140)
    ]
    return [(1, "shop", opened_at, 400), *other_batches]


def _add_duplicates(rng: random.Random, rows: list[dict], identical: int) -> list[dict]:
    hot_key_row = next(
        r
        for r in rows
        if r["customer_id"] == HOT_KEY and r["phone"] and r["created_at"]
    )
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [hot_key_row] * identical
    rng.shuffle(rows)
    return rows


def _key(rng: random.Random) -> int | None:
    if rng.random() < 1 / 3:
        return HOT_KEY
    if rng.random() < 0.1:
        return rng.choice(
            [None, None, None, 0, -1, 1_250_003, 1_250_004, 2**31 - 1, -(2**31)]
        )
    return rng.randrange(3, 400)


def _random_value_or_missing(rng: random.Random, values: list) -> str | None:
    return rng.choice(MISSING_VALUES if rng.random() < 0.2 else values)


def _random_contact_fields(rng: random.Random) -> dict:
    number = rng.randrange(3000)
    return {
        "first_name": _random_value_or_missing(rng, NAMES),
        "last_name": _random_value_or_missing(rng, NAMES),
        "email": _random_value_or_missing(
            rng, [f" U{number}@Example.COM", f"u{number}@example.com", "É@x", "a@b.c\n"]
        ),
        "phone": _random_value_or_missing(
            rng, [*PHONES, *[f"+1 555 000 {number:04d}"] * 8]
        ),
        "address": _random_value_or_missing(rng, ADDRESSES[:-1] * 20 + ADDRESSES[-1:]),
        "city": _random_value_or_missing(rng, CITIES),
        "country": _random_value_or_missing(rng, COUNTRIES),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.4:
        return rng.choice(TIMESTAMPS)
    return datetime(rng.randrange(2019, 2027), 6, 1) + timedelta(
        hours=rng.randrange(100)
    )


def _random_customer(rng: random.Random) -> dict:
    key = _key(rng)
    # Most rows reuse the customer's contact details, so not every version is a change.
    reuse_contacts = key is not None and rng.random() < 0.6
    return {
        **_random_contact_fields(random.Random(key) if reuse_contacts else rng),
        "customer_id": key,
        "created_at": None if rng.random() < 0.05 else _random_timestamp(rng),
        "padding": rng.choice(["00ff", "", None]),
    }


def _random_silver_row(rng: random.Random, key: int) -> dict:
    row = {
        name: "Unknown" if value is None else value.strip(" ")
        for name, value in _random_contact_fields(rng).items()
    }
    return {
        **row,
        "customer_id": key,
        "email": row["email"].lower(),
        "phone": "".join(c for c in row["phone"] if c in "0123456789+"),
        "created_at": _random_timestamp(rng),
        "full_name": f"{row['first_name']} {row['last_name']}",
    }


def _random_input_line(rng: random.Random) -> str | None:
    def format_csv_field(value: str | None) -> str:
        if value is None:
            return ""
        skip_quoting = value and not set(value) & set('",') and rng.random() < 0.9
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    values = {
        **_random_contact_fields(rng),
        "customer_id": rng.choice([rng.choice(KEY_STRINGS), "12"]),
        "created_at": rng.choice(
            [rng.choice(TIMESTAMP_STRINGS), "2024-05-06 07:08:09.1"]
        ),
        "padding": rng.choice(["ab", None, '"', ","]),
    }
    line = ",".join(format_csv_field(values[name]) for name in RAW_COLUMNS)
    header = ",".join(RAW_COLUMNS)
    malformed_lines = [
        None,
        "",
        "  ",
        "\t",
        header,
        f" {header}",
        "," * 9,
        line[:-9],
        line + ",",
        f'"{line}',
        f'x"{line}',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.3 else line


def _random_retired_keys(rng: random.Random) -> list[tuple]:
    chain = [(key, "merged", key + 1, None) for key in range(1000, 1070)]
    cycle = [(2000 + n, "merged", 2000 + (n + 1) % 5, None) for n in range(5)]
    into_cycle = [(2010, "merged", 2000, None), (2020, "merged", 2020, None)]
    random_rows = [
        (
            _key(rng),
            rng.choice(["merged", "merged", "erased", "Erased", None]),
            _key(rng),
            rng.choice([*TIMESTAMPS, None]),
        )
        for _ in range(300)
    ]
    return chain + cycle + into_cycle + random_rows + random_rows[:20]
