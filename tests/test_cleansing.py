"""Tests for the cleansing rules using handwritten rows. All personal data is synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, create_map, lit

from cupel.errors import LoadCheckError, SchemaError, SpecError
from cupel.operators.cleansing import cleanse, fill_defaults
from cupel.operators.spec import CleansingSpec, ColumnMerge
from cupel.plans.customers import SILVER_CUSTOMER, WIDE_KEY_SILVER
from cupel.plans.silver.checks import check_silver, assert_silver_valid
from cupel.plans.silver.other_tables import LATEST_ORDER_SPEC
from tests.support import assert_same_rows, at, make_df, collect_sorted

RAW_ROWS = [
    (
        1,
        " Ada ",
        "Lee",
        " ADA@Example.COM ",
        " +1 (555) 0001 ",
        " 1 Main St ",
        " London ",
        " UK ",
        "2024-01-01",
    ),
    (2, None, None, None, "+1-555-0002", None, None, None, "2024-01-02"),
    (None, "No", "Key", "k@example.com", "3", "A", "Paris", "France", "2024-01-03"),
    (4, "No", "Time", "t@example.com", "4", "A", "Paris", "France", None),
    (5, "No", "Phone", "p@example.com", None, "A", "Paris", "France", "2024-01-05"),
    (6, "Old", "Row", "old@example.com", "60", "A", "Paris", "France", "2023-01-01"),
    (6, "New", "Row", None, "61", "B", "Tokyo", "Japan", "2024-01-06"),
    (7, "Old", "Wins", "old@example.com", "70", "A", "Paris", "France", "2023-01-01"),
    (7, "New", "Loses", "new@example.com", None, "B", "Tokyo", "Japan", "2024-01-07"),
    (8, "  ", "Blank", "", "n/a", "A", "Paris", "France", "2024-01-08"),
    (9, "Tie", "B", "b@example.com", "91", "B", "Tokyo", "Japan", "2024-01-09"),
    (9, "Tie", "A", "a@example.com", "90", "A", "Paris", "France", "2024-01-09"),
    (
        10,
        "\tTab",
        "Kept",
        "x@example.com",
        "1+2 x3",
        "A",
        "Paris",
        "France",
        "2024-01-10",
    ),
]
EXPECTED_SILVER_ROWS = [
    (
        1,
        "ada@example.com",
        "+15550001",
        "1 Main St",
        "London",
        "UK",
        "2024-01-01",
        "Ada Lee",
    ),
    (
        2,
        "Unknown",
        "+15550002",
        "Unknown",
        "Unknown",
        "Unknown",
        "2024-01-02",
        "Unknown Unknown",
    ),
    (6, "Unknown", "61", "B", "Tokyo", "Japan", "2024-01-06", "New Row"),
    (7, "old@example.com", "70", "A", "Paris", "France", "2023-01-01", "Old Wins"),
    (8, "", "", "A", "Paris", "France", "2024-01-08", " Blank"),
    (9, "a@example.com", "90", "A", "Paris", "France", "2024-01-09", "Tie A"),
    (10, "x@example.com", "1+23", "A", "Paris", "France", "2024-01-10", "\tTab Kept"),
]


@pytest.fixture
def raw(spark):
    return make_df(spark, [(*row[:8], at(row[8])) for row in RAW_ROWS], "raw_customer")


def test_cleanse_applies_each_rule(raw):
    assert collect_sorted(cleanse(raw, SILVER_CUSTOMER)) == [
        (*r[:6], at(r[6]), r[7]) for r in EXPECTED_SILVER_ROWS
    ]


def test_cleanse_ignores_row_order_duplicates_and_extra_columns(raw):
    shuffled_df = raw.union(raw).repartition(5).withColumn("extra", raw["city"])
    assert_same_rows(
        cleanse(shuffled_df, SILVER_CUSTOMER), cleanse(raw, SILVER_CUSTOMER)
    )


def test_cleanse_casts_string_timestamps(raw):
    string_ts_df = raw.withColumn("created_at", raw["created_at"].cast("string"))
    assert_same_rows(
        cleanse(string_ts_df, SILVER_CUSTOMER), cleanse(raw, SILVER_CUSTOMER)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("phone", ["1", None])
@pytest.mark.parametrize("key", [2**31, -(2**31) - 1])
def test_int32_key_overflow_raises_even_if_row_would_be_dropped(
    spark, settings, ansi, phone, key
):
    settings({"spark.sql.ansi.enabled": ansi})
    row = {"customer_id": key, "phone": phone, "created_at": at("2024-01-01")}
    raw_df = make_df(spark, [row], "raw_customer")
    with pytest.raises(PySparkException, match=f"customer_id does not fit int: {key}"):
        cleanse(raw_df, SILVER_CUSTOMER).collect()
    assert cleanse(raw_df, WIDE_KEY_SILVER).count() == (1 if phone else 0)


def test_malformed_timestamp_raises(raw):
    with pytest.raises(PySparkException, match="created_at does not fit timestamp_ntz"):
        cleanse(
            raw.withColumn("created_at", raw["last_name"]), SILVER_CUSTOMER
        ).collect()


def test_missing_column_raises_schema_error(raw):
    with pytest.raises(SchemaError, match="phone"):
        cleanse(raw.drop("phone"), SILVER_CUSTOMER)


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        ({"required": ["o_clerk"]}, "required: unknown column o_clerk"),
        ({"tie_break": ["o_clerk desc"]}, "tie_break: unknown column o_clerk"),
        ({"defaults": {"o_totalprice": "Unknown"}}, "does not fit o_totalprice"),
        ({"defaults": {"o_orderstatus": 0}}, "does not fit o_orderstatus"),
        ({"defaults": {"o_custkey": 2**63}}, "does not fit o_custkey"),
        ({"defaults": {"o_custkey": True}}, "does not fit o_custkey"),
        ({"defaults": {"o_orderdate": "soon"}}, "does not fit o_orderdate"),
        ({"rules": {"o_custkey": ["trim"]}}, "trim needs text"),
        ({"rules": {"o_orderstatus": ["polish"]}}, "unknown rule polish"),
        ({"types": {"o_custkey": "whole"}}, "unknown type whole"),
        ({"newest_by": None}, "given together"),
        ({"merges": [ColumnMerge("o_custkey", ["o_orderstatus"])]}, "exists already"),
        (
            {"merges": [ColumnMerge("both", ["o_clerk"])]},
            "merges: unknown column o_clerk",
        ),
    ],
)
def test_invalid_spec_is_rejected_before_reading_data(spark, change, fault):
    with pytest.raises(SpecError, match=fault):
        cleanse(make_df(spark, [], "orders"), replace(LATEST_ORDER_SPEC, **change))


def test_spec_round_trips_through_json(raw):
    restored = CleansingSpec.from_json(SILVER_CUSTOMER.to_json())
    assert_same_rows(cleanse(raw, restored), cleanse(raw, SILVER_CUSTOMER))


@pytest.mark.parametrize("document", ["", "[]", "{}", '{"columns": [], "colour": 1}'])
def test_from_json_rejects_invalid_spec(document):
    with pytest.raises(SpecError):
        CleansingSpec.from_json(document)


def test_row_is_dropped_when_rule_nulls_required_column(spark):
    df = make_df(spark, [(" 1 ",), ("n/a",), ("x",), (None,)], "id string")
    spec = CleansingSpec(["id"], rules={"id": ["trim", "integer"]}, required=["id"])
    assert collect_sorted(cleanse(df, spec)) == [(1,)]


def test_non_string_defaults_are_time_zone_independent(spark):
    df = make_df(spark, [(None, None)], "seen timestamp_ntz, price double")
    dst_gap_timestamp = datetime(2021, 3, 14, 2, 30)
    filled_df = fill_defaults(df, {"seen": dst_gap_timestamp, "price": 0})
    assert collect_sorted(filled_df) == [(dst_gap_timestamp, 0.0)]


TEXT_STRATEGY = st.none() | st.text(" aB+1\tÉ😀", max_size=3)
ROW_STRATEGY = st.tuples(
    st.none() | st.integers(0, 4),
    *[TEXT_STRATEGY] * 7,
    st.sampled_from([None, at("2020-01-01"), at("2020-01-02")]),
)


@hypothesis_settings(
    max_examples=25,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ROW_STRATEGY, max_size=30))
def test_cleanse_matches_python_reference(spark, rows):
    latest_by_key = {}
    for key, first, last, email, phone, *location, created_at in rows:
        if None in (key, phone, created_at):
            continue
        texts = [email and email.lower(), *location, first, last]
        email, *location, first, last = [
            "Unknown" if t is None else t.strip(" ") for t in texts
        ]
        phone = "".join(c for c in phone if c in "0123456789+")
        sort_key = (datetime.max - created_at, email, phone, *location, first, last)
        row = (key, email, phone, *location, created_at, f"{first} {last}")
        latest_by_key[key] = min(
            latest_by_key.get(key, (sort_key, row)), (sort_key, row)
        )
    silver_df = cleanse(make_df(spark, rows, "raw_customer"), SILVER_CUSTOMER)
    assert collect_sorted(silver_df) == sorted(row for _, row in latest_by_key.values())


def test_silver_checks_accept_cleansed_rows_and_flag_invalid_rows(raw):
    silver_df = cleanse(raw, SILVER_CUSTOMER)
    assert_silver_valid(silver_df)
    invalid_df = silver_df.filter("customer_id = 6").withColumns(
        {"email": lit("A@b"), "city": lit(None)}
    )
    violations = {
        name: rest
        for name, *rest in collect_sorted(check_silver(silver_df.union(invalid_df)))
        if rest[0]
    }
    assert violations == dict.fromkeys(
        ["unique_key", "no_nulls", "email_normalized"], [1, 6]
    )
    with pytest.raises(LoadCheckError, match="unique_key"):
        assert_silver_valid(silver_df.union(silver_df))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("stored_as", ["string", "timestamp"])
def test_timestamps_with_offsets_are_compared_in_utc(spark, settings, zone, stored_as):
    settings({"spark.sql.session.timeZone": zone})
    timestamps = {
        "1": "2024-01-01T12:00:00+09:00",
        "2": "2024-01-01 01:30:00.5-05:00",
        "3": "2024-01-01 05:00:00Z",
    }
    df = make_df(
        spark,
        [{"customer_id": 1, "phone": phone} for phone in timestamps],
        "raw_customer",
    )
    timestamp_col = create_map(
        *(lit(part) for pair in timestamps.items() for part in pair)
    )[col("phone")]
    silver_df = cleanse(
        df.withColumn("created_at", timestamp_col.cast(stored_as)), SILVER_CUSTOMER
    )
    assert collect_sorted(silver_df.select("phone", "created_at")) == [
        ("2", at("2024-01-01 06:30:00.5"))
    ]
