"""Tests for cleansing tables related by foreign keys into one layer. All data is synthetic."""

import dataclasses
import json
import re
from collections import Counter

import pytest

from cupel import session
from cupel.errors import SchemaError, SpecError
from cupel.operators import relations
from cupel.operators.relations import (
    ForeignKey,
    RelatedTable,
    classify_rows,
    tables_from_json,
)
from cupel.plans.silver.related import SALES_TABLES, cleanse_layer
from cupel.sources.table_set import TableSet
from tests.support import (
    SimulatedCrash,
    make_df,
    physical_plan,
    stop_at_publish,
    collect_sorted,
)

SHOP = RelatedTable("shop", required=["code"])
SALE = RelatedTable(
    "sale",
    ["day"],
    [ForeignKey(["shop"], "shop", ["code"])],
    keys=["no"],
    newest_by="day",
)


def make_inputs(spark, shops, sales=()):
    return {
        "shop": make_df(spark, shops, "code string, town string"),
        "sale": make_df(spark, sales, "no int, shop string, day int"),
    }


def test_cleanses_valid_rows_and_quarantines_rejected_rows_unchanged(spark, store):
    shops = [(" a", None), ("a", ""), (None, " x ")]
    sales = [
        (1, "a ", 2),
        (1, "a ", 2),
        (1, "a", 1),
        (1, "b ", 9),
        (2, None, 1),
        (3, "b", None),
    ]
    tables = cleanse_layer(
        TableSet(store, "silver.all"), [SALE, SHOP], make_inputs(spark, shops, sales)
    )
    assert {name: collect_sorted(df) for name, df in tables.items()} == {
        "silver.shop": [("a", ""), ("a", "Unknown")],
        "quarantine.shop": [(None, " x ", "incomplete")],
        "silver.sale": [(1, "a", 2)],
        "quarantine.sale": [
            *(
                (1, "a", 1, "superseded"),
                (1, "a ", 2, "superseded"),
                (1, "b ", 9, "orphan"),
            ),
            *((2, None, 1, "orphan"), (3, "b", None, "incomplete")),
        ],
    }


def test_orphan_check_and_deduplication_share_one_shuffle_with_bounded_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    materialized = []
    materialize = relations.materialize
    monkeypatch.setattr(
        relations, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    tables = make_inputs(
        spark, [("a", "x")], [(n, shop, 1) for n in range(50) for shop in "aab"]
    )
    sale_spec = dataclasses.replace(SALE, keys=["shop", "no"])
    classified_df = classify_rows(tables["sale"], sale_spec, tables)
    outcomes = Counter(row[-1] for row in collect_sorted(classified_df))
    assert outcomes == {"kept": 50, "superseded": 50, "orphan": 50}
    (plan,) = map(physical_plan, materialized)
    # One exchange for the sales and one for the shop codes.
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*, 150\)", plan)) == 2


@pytest.mark.parametrize("keys", [["shop", "no"], ["no"]])
def test_hot_keys_are_classified_like_other_keys(spark, keys):
    hot_rows = [
        (1, shop, day) for shop in (" a", "b", None) for day in (None, *range(600), 599)
    ]
    other_rows = [(2, "c", 1), (2, "c ", 2), (2, "c", None), (3, "d", 1)]
    tables = make_inputs(spark, [("a", "x"), ("c", "y")], [*hot_rows, *other_rows])
    rows = collect_sorted(
        classify_rows(tables["sale"], dataclasses.replace(SALE, keys=keys), tables)
    )
    assert Counter(row[:3] for row in rows) == Counter([*hot_rows, *other_rows])
    assert [row[:3] for row in rows if row[3] == "kept"] == [
        (1, " a", 599),
        (2, "c ", 2),
    ]
    outcomes = Counter(row[3] for row in rows)
    assert outcomes == {"kept": 2, "superseded": 601, "orphan": 1203, "incomplete": 4}


def test_crashed_run_leaves_published_tables_unchanged(spark, store):
    layer = TableSet(store, "silver.all")
    new_inputs = make_inputs(spark, [("b", "y")], [(2, "b", 1)])
    cleanse_layer(layer, [SHOP, SALE], make_inputs(spark, [("a", "x")], [(1, "a", 1)]))

    def read_published_rows():
        tables = layer.read()
        return collect_sorted(tables["silver.shop"]) + collect_sorted(
            tables["silver.sale"]
        )

    for publish_count in (1, 4):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            stop_at_publish(patch, publish_count)
            cleanse_layer(layer, [SHOP, SALE], new_inputs)
        assert read_published_rows() == [("a", "x"), (1, "a", 1)]
    cleanse_layer(layer, [SHOP, SALE], new_inputs)
    assert read_published_rows() == [("b", "y"), (2, "b", 1)]


@pytest.mark.parametrize(
    "shop",
    [
        RelatedTable("shop", required=["nowhere"]),
        RelatedTable("shop", references=[ForeignKey(["code"], "sale", ["shop"])]),
        RelatedTable("shop", references=[ForeignKey(["code"], "region", ["code"])]),
        RelatedTable("shop", references=[ForeignKey(["code"], "sale", ["nowhere"])]),
        SALE,
    ],
)
def test_rejects_invalid_table_spec(spark, store, shop):
    with pytest.raises((SpecError, SchemaError)):
        cleanse_layer(
            TableSet(store, "silver.all"), [shop, SALE], make_inputs(spark, [])
        )


def test_table_specs_round_trip_through_json():
    def to_json(tables):
        return json.dumps([dataclasses.asdict(table) for table in tables])

    assert to_json(tables_from_json(to_json(SALES_TABLES))) == to_json(SALES_TABLES)
    with pytest.raises(SpecError):
        tables_from_json('[{"name": "shop", "colour": "red"}]')
