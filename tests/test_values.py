"""Tests for parsing, cleaning and formatting individual values. Malformed inputs are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from cupel.functions.sizes import format_size
from cupel.functions.times import hour_start, seconds_between, week_start
from cupel.plans.ingest.exports import CSV_HEADER, parse_lines
from cupel.plans.ingest.staging import (
    parse_timestamps,
    scrub_contacts,
    cast_key_and_timestamp,
)
from cupel.plans.profiling.sizes import table_size_report
from cupel.plans.quality.addresses import split_addresses
from tests.support import at, make_df, records, collect_sorted, write_tables


def staged(spark, column, values):
    rows = [{"stage_id": i, column: text} for i, text in enumerate(values)]
    return make_df(spark, rows, "staged_customer")


def test_casts_keys_and_reports_status(spark):
    cases = {
        " +007 ": (7, "ok"),
        "-2147483648": (-(2**31), "ok"),
        "2147483648": (None, "overflow"),
        "9" * 50: (None, "overflow"),
        "12.0": (None, "malformed"),
        "5\n": (None, "malformed"),
        "１２": (None, "malformed"),
        "  ": (None, "missing"),
    }
    typed_df = cast_key_and_timestamp(staged(spark, "customer_id", cases))
    assert [row[1:3] for row in collect_sorted(typed_df)] == list(cases.values())


@pytest.mark.parametrize(
    ("column", "text"),
    [("customer_id", "2147483648"), ("customer_id", "x"), ("created_at", "2023-02-29")],
)
def test_strict_cast_rejects_invalid_values_but_allows_missing(spark, column, text):
    assert (
        cast_key_and_timestamp(staged(spark, column, [None, ""]), strict=True).count()
        == 2
    )
    with pytest.raises(PySparkException, match="staged row 1"):
        cast_key_and_timestamp(staged(spark, column, [None, text]), strict=True).count()


def test_parses_timestamps_and_detects_format(spark):
    cases = {
        "2021-03-14 02:30:00": ("iso", "2021-03-14 02:30"),
        "2024-01-01T00:00:00.25+05:30": ("iso", "2023-12-31 18:30:00.25"),
        "2024-01-01 00:00:00-00:30": ("iso", "2024-01-01 00:30"),
        "2024-01-01 00:00:00Z": ("iso", "2024-01-01"),
        " 29.02.2024 23:59 ": ("dotted", "2024-02-29 23:59"),
        "1000000000": ("epoch_s", "2001-09-09 01:46:40"),
        "1000000000001": ("epoch_ms", "2001-09-09 01:46:40.001"),
        "29.02.2023": ("bad", None),
        "2024-01-01 00:00:00+18:01": ("bad", None),
        "0001-01-01 00:00:00+00:01": ("bad", None),
        "9999-12-31 23:59:59-00:01": ("bad", None),
        "": ("missing", None),
    }
    parsed_df = parse_timestamps(staged(spark, "created_at", cases))
    assert [row[1:] for row in collect_sorted(parsed_df)] == [
        (format_name, at(timestamp)) for format_name, timestamp in cases.values()
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    timestamps_df = make_df(
        spark,
        [(at("2021-03-14 02:30:00.5"), at("2021-03-14 01:30"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    a, b = col("a"), col("b")
    result_df = timestamps_df.select(
        seconds_between(b, a), seconds_between(a, b), hour_start(a), week_start(a)
    )
    assert collect_sorted(result_df) == [
        (3600, -3601, at("2021-03-14 02:00"), at("2021-03-08").date())
    ]


def test_scrub_contacts_normalizes_text_and_nulls_placeholders(spark):
    cases = {
        "\N{NO-BREAK SPACE}Zoe\N{COMBINING DIAERESIS} \t\n Lee\N{EM SPACE}": "Zo\xeb Lee",
        "\N{ANGSTROM SIGN}": "\N{LATIN CAPITAL LETTER A WITH RING ABOVE}",
        " N/A\t": None,
        "un\N{KELVIN SIGN}nown": None,
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        "": None,
    }
    rows = [
        {"customer_id": i, "first_name": text, "phone": "+ -"}
        for i, text in enumerate(cases)
    ]
    scrubbed_df = scrub_contacts(make_df(spark, rows, "raw_customer"))
    assert [(row[1], row[4]) for row in collect_sorted(scrubbed_df)] == [
        (name, None) for name in cases.values()
    ]


def test_parses_csv_export_lines_and_flags_malformed_rows(spark):
    long_text = 'a""' * 100_000
    lines = [
        '" 7 ",A,"",,"1,2","say ""hi""", x ,c,2024-01-02 03:04:05.6,p',
        f',,,,,"{long_text}",,,,',
        '1,a"b,,,,,,,,',
        "1,,,,,,,,,,",
        '"",,,,,,,,soon,',
        "1,,,,,,,,2024-01-02,",
        CSV_HEADER,
        "  ",
        None,
    ]
    parsed_df = parse_lines(
        make_df(spark, [(i, "f", line) for i, line in enumerate(lines)], "export_line")
    )
    rows = [row[3:] for row in collect_sorted(parsed_df)]
    assert rows[0] == (
        "loaded",
        7,
        "A",
        "",
        None,
        "1,2",
        'say "hi"',
        " x ",
        "c",
        at("2024-01-02 03:04:05.6"),
        "p",
    )
    assert rows[1][6] == 'a"' * 100_000
    assert [row[0] for row in rows[2:]] == [
        "bad_shape",
        "bad_shape",
        "bad_key",
        "bad_time",
    ]
    assert {value for row in rows[2:] for value in row[1:]} == {None}


def test_splits_addresses_into_components(spark):
    notes = "ring twice, " * 5000 + "then wait"
    cases = {
        " 12  Main St\t": (None, "12", "Main St", None, None, "parsed"),
        "12b Main St, Unit 4": (None, "12b", "Main St", "4", None, "parsed"),
        "1-3 MAIN ST APT. 2C, by the shop": (
            None,
            "1-3",
            "MAIN ST",
            "2C",
            "by the shop",
            "parsed",
        ),
        '"Mill, House", 7 Elm Rd #9': (
            "Mill, House",
            "7",
            "Elm Rd",
            "9",
            None,
            "parsed",
        ),
        "93Elm Rd ,Unit 26": (None, "93", "Elm Rd", "26", None, "parsed"),
        "Hauptstraße 5a": (None, "5a", "Hauptstraße", None, None, "parsed"),
        "12 Route 66": (None, "12", "Route 66", None, None, "parsed"),
        "4 Old Flat Road": (None, "4", "Old Flat Road", None, None, "parsed"),
        f"3 Oak Way, Unit 1\n{notes}": (None, "3", "Oak Way", "1", notes, "parsed"),
        "The Green": (None, None, "The Green", None, None, "partial"),
        "N/A": (None, None, None, None, None, "missing"),
        None: (None, None, None, None, None, "missing"),
    }
    parsed_df = split_addresses(
        make_df(spark, list(enumerate(cases)), "id int, address string")
    )
    assert [row[2:] for row in collect_sorted(parsed_df)] == list(cases.values())


def test_formats_human_readable_sizes(spark):
    cases = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        10_752: "11 kB",
        10_485_247: "10239 kB",
        10_485_248: "10 MB",
        5 * 2**30: "5120 MB",
        2**62: "4096 PB",
    }
    sizes_df = make_df(spark, [(size,) for size in cases], "size bigint")
    assert (
        dict(collect_sorted(sizes_df.select("size", format_size(col("size"))))) == cases
    )


def test_reports_table_row_counts_and_sizes(spark, tmp_path):
    folder = write_tables(
        tmp_path, raw_customer=[{"customer_id": 1, "city": "Köln"}, {"city": ""}]
    )
    report = {
        row.pop("table_name"): row for row in records(table_size_report(spark, folder))
    }
    for table_name, row_count, payload_bytes in [
        ("raw_customer", 2, 13),
        ("customer_feed", 0, 0),
        ("prior_silver", 0, 0),
    ]:
        assert report[table_name] == {
            "total_rows": row_count,
            "payload_bytes": payload_bytes,
            "payload_size": f"{payload_bytes} bytes",
            "file_bytes": (tmp_path / f"{table_name}.parquet").stat().st_size,
        }
