"""Tests that tables published to the catalog are readable without this library."""

from itertools import count

import pytest
from pyspark.sql import SparkSession

from cupel.errors import SettingError
from cupel.plans.silver.publication import read_by_name_and_path
from cupel.sources import catalog
from tests.support import SimulatedCrash, stop_at_publish, collect_sorted

TABLE_NAME = "published.numbers"


def found(spark):
    return [
        collect_sorted(df) for df in read_by_name_and_path(spark, TABLE_NAME).values()
    ]


def test_crash_before_catalog_update_preserves_previous_version(spark, store):
    def crash(*_, **__):
        raise SimulatedCrash

    store.publish(TABLE_NAME, spark.range(2))
    for inject_crash in (
        stop_at_publish,
        lambda patch: patch.setattr(catalog, "register", crash),
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch)
            store.publish(TABLE_NAME, spark.range(5, 9))
        assert found(spark) == [[(0,), (1,)]] * 2
    store.publish(TABLE_NAME, spark.range(7, 8))
    assert found(spark) == [[(7,)]] * 2


def test_catalog_table_reflects_appends_and_schema_changes(spark, store):
    store.publish(TABLE_NAME, spark.range(1))
    store.table(TABLE_NAME).append(spark.range(3, 4))
    assert collect_sorted(spark.table(TABLE_NAME)) == [(0,), (3,)]
    for column in ("id", "string(id) AS text"):
        df = spark.range(1).selectExpr(column)
        store.publish(TABLE_NAME, df)
        assert found(spark) == [collect_sorted(df)] * 2


def crash_at_catalog_change(patch, allowed_changes):
    """Allow `allowed_changes` catalog changes, then raise SimulatedCrash on the next one."""
    remaining = iter(range(allowed_changes))

    def wrap_with_crash(func, is_change):
        def wrapper(*args):
            if is_change(*args) and next(remaining, None) is None:
                raise SimulatedCrash
            return func(*args)

        return wrapper

    patched_sql = wrap_with_crash(
        SparkSession.sql, lambda _, sql, *__: not sql.startswith("DESCRIBE")
    )
    patch.setattr(SparkSession, "sql", patched_sql)
    patch.setattr(
        catalog, "_set_columns", wrap_with_crash(catalog._set_columns, lambda *_: True)
    )


@pytest.mark.parametrize("change", ["upsert", "wider key", "narrower key"])
def test_crash_at_any_catalog_change_leaves_table_readable_by_name_and_path(
    spark, store, change
):
    original_df = spark.range(200).selectExpr("int(id) AS id").coalesce(1)
    table = store.table(TABLE_NAME)
    key_type = "smallint" if change == "narrower key" else "bigint"

    def apply_change():
        if change == "upsert":
            table.upsert(original_df.selectExpr("-1 AS id").limit(1), ["id"])
        else:
            store.publish(
                TABLE_NAME,
                spark.range(1).selectExpr(f"{key_type}(id) AS id"),
                "raw.numbers",
            )

    for allowed_changes in count():
        store.publish(TABLE_NAME, original_df)
        table.upsert(original_df.limit(1), ["id"])
        try:
            with pytest.MonkeyPatch.context() as patch:
                crash_at_catalog_change(patch, allowed_changes)
                apply_change()
            break
        except SimulatedCrash:
            assert found(spark) in (
                [collect_sorted(original_df)] * 2,
                [collect_sorted(table.read())] * 2,
            )
        with table.writing():
            pass
        assert spark.table(TABLE_NAME).dtypes == table.read().dtypes
    assert allowed_changes >= 3 and found(spark) == [collect_sorted(table.read())] * 2
    assert (
        catalog.find_entry(spark, TABLE_NAME).location not in table.superseded_folders()
    )


def test_publish_does_not_overwrite_table_created_outside_the_library(spark, store):
    spark.sql("CREATE SCHEMA IF NOT EXISTS published")
    spark.range(3).write.saveAsTable("published.theirs")
    with pytest.raises(SettingError):
        store.publish("published.theirs", spark.range(1))
    assert spark.table("published.theirs").count() == 3
