"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from cupel.operators.cleansing import cleanse
from cupel.plans.customers import SILVER_CUSTOMER
from cupel.plans.ingest import staging
from cupel.plans.privacy.copies import mask_customers
from cupel.plans.quality.contacts import international_phones
from cupel.plans.quality.places import standardize_places
from cupel.plans.synthetic.customers import generate_raw_customers
from cupel.plans.versions.history import build_yearly_snapshots
from cupel.sources.files import read_input
from tests.support import data_dir, physical_plan


@pytest.fixture
def raw(spark):
    return read_input(spark, data_dir("sf0.01"), "raw_customer")


def count_shuffles(df):
    return len(re.findall("Exchange (?:hash|range|Round|Single)", physical_plan(df)))


def test_cleansing_prunes_filters_and_partially_deduplicates_before_single_shuffle(
    settings, raw
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    silver_df = cleanse(raw, SILVER_CUSTOMER)
    plan = physical_plan(silver_df)
    assert count_shuffles(silver_df) == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    assert re.search(r"PushedFilters: \[.*IsNotNull\(phone\)", plan)
    assert plan.count("regexp_replace") == 1
    assert "padding" not in plan and "Python" not in plan


def test_yearly_snapshots_use_single_file_scan(raw):
    assert physical_plan(build_yearly_snapshots(raw, 2021, 2025)).count("FileScan") == 1


def test_row_level_transformations_avoid_shuffles_and_python_udfs(spark, raw):
    silver_df = read_input(spark, data_dir("sf0.01"), "prior_silver")
    # The secret is a dummy value.
    for df in (
        generate_raw_customers(spark, 10**12),
        staging.scrub_contacts(raw),
        mask_customers(silver_df, "made up"),
    ):
        assert count_shuffles(df) == 0
        assert "Python" not in physical_plan(df)


@pytest.mark.parametrize("job", [standardize_places, international_phones])
def test_small_lookup_joins_avoid_sort_merge_join(spark, settings, job):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "SortMergeJoin" not in physical_plan(job(spark, data_dir("sf0.01")))
