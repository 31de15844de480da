"""Tests for learned models and rules: held-out accuracy, label leakage and model persistence."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, concat, floor, lit, when

from cupel import session
from cupel.operators.cleansing import cleanse
from cupel.operators.spec import CleansingSpec
from cupel.plans.identity import matcher
from cupel.plans.profiling.suggestions import suggest_column_rules, to_spec
from cupel.plans.quality import country_model, junk
from cupel.plans.quality.junk import learn_rare_bigrams, score_junk
from cupel.sources.files import read_input
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_df,
    measure_stage_metrics,
    records,
    collect_sorted,
    write_tables,
)


def given(scale, name):
    return pq.read_table(Path(data_dir(scale)) / f"{name}.parquet").to_pylist()


def is_training_pair(pair):
    return pair["same_person"] is not None and pair["queued_at"] < at("2025-10-01")


@pytest.mark.parametrize(("scale", "wanted"), [("sf0.01", 0.8), ("sf0.1", 0.87)])
def test_matcher_meets_held_out_accuracy_threshold(spark, store, scale, wanted):
    scored_df = matcher.learned_duplicate_matcher(
        spark, data_dir(scale), warehouse=store.storage.root
    )
    predictions = {
        pair_id: (score, predicted)
        for pair_id, score, predicted in collect_sorted(scored_df)
    }
    pairs = [
        pair for pair in given(scale, "match_review") if not is_training_pair(pair)
    ]
    assert scored_df.count() == len(pairs) and predictions.keys() == {
        pair["pair_id"] for pair in pairs
    }
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in predictions.values()
    )
    is_correct = [
        predictions[p["pair_id"]][1] == p["same_person"]
        for p in pairs
        if p["same_person"] is not None
    ]
    assert sum(is_correct) / len(is_correct) >= wanted
    _, metrics = store.latest_model(matcher.MODEL_NAME)
    assert metrics["accuracy"] == pytest.approx(sum(is_correct) / len(is_correct))


def test_scores_ignore_pair_order_and_held_out_labels_and_match_saved_model(
    spark, store, tmp_path
):
    input_dir = data_dir("sf0.01")
    scored_df = matcher.learned_duplicate_matcher(
        spark, input_dir, warehouse=store.storage.root
    )
    modified_pairs = [
        pair
        | {"left_id": pair["right_id"], "right_id": pair["left_id"]}
        | (
            {}
            if is_training_pair(pair) or pair["same_person"] is None
            else {"same_person": True}
        )
        for pair in given("sf0.01", "match_review")
    ]
    modified_dir = write_tables(
        tmp_path / "data",
        match_review=modified_pairs,
        raw_customer=given("sf0.01", "raw_customer"),
    )
    assert_same_rows(matcher.learned_duplicate_matcher(spark, modified_dir), scored_df)

    pairs_df = read_input(spark, input_dir, "match_review").join(
        scored_df, "pair_id", "left_semi"
    )
    features_df = matcher.build_pair_features(
        pairs_df, read_input(spark, input_dir, "raw_customer")
    )
    assert_same_rows(
        matcher.score_pairs(matcher.load_matcher(store), features_df).select(
            scored_df.columns
        ),
        scored_df,
    )


def test_pair_features_are_symmetric_and_zero_for_missing_or_placeholder_values(spark):
    # The customers are synthetic.
    ada = {
        "first_name": "Ada",
        "last_name": "Lee",
        "phone": "+44 207 946 0001",
        "city": "Paris",
    }
    placeholders = {
        "first_name": "n/a",
        "email": "none@nomail.invalid",
        "phone": "000-000-0000",
    }
    customers = [
        ada | {"customer_id": 1},
        {
            "customer_id": 2,
            "first_name": "LEE\t",
            "last_name": "Adda",
            "phone": "020/79460001",
        },
        placeholders | {"customer_id": 3},
        placeholders | {"customer_id": 4},
        ada | {"customer_id": None},
    ]
    id_pairs = [(1, 2), (2, 1), (1, 3), (1, 99), (98, 99), (3, 4)]
    pairs_df = make_df(
        spark, [(n, *ids) for n, ids in enumerate(id_pairs)], "match_review"
    )
    features_df = matcher.build_pair_features(
        pairs_df, make_df(spark, customers, "raw_customer")
    )
    forward_features, reverse_features, *empty_features = (
        row[-1] for row in collect_sorted(features_df)
    )
    assert forward_features == reverse_features and max(forward_features) == 1
    assert empty_features == [[0.0] * matcher.NUM_FEATURES] * 4


def test_pair_features_include_contacts_shared_only_by_intermediate_versions(spark):
    # The contact details are synthetic.
    def make_version(customer_id, year, contact_id):
        contacts = {
            "email": f"{'abcdef'[contact_id] * 6}@example.com",
            "phone": f"+1555010{contact_id}",
        }
        return {
            "customer_id": customer_id,
            "created_at": at(f"{year}-01-01"),
            **contacts,
        }

    contact_ids = {1: (1, 0, 2), 2: (3, 0, 4)}
    rows = [
        make_version(key, 2020 + i, n)
        for key, ids in contact_ids.items()
        for i, n in enumerate(ids)
    ]
    pairs_df = make_df(spark, [(0, 1, 2)], "match_review")
    (row,) = records(
        matcher.build_pair_features(pairs_df, make_df(spark, rows, "raw_customer"))
    )
    assert row["evidence"][4:7] == [1.0, 1.0, 1.0]


def test_rows_per_task_stay_bounded_when_keys_are_skewed_to_one_customer(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10_000)
    # One customer has 2,000 synthetic addresses and shares the first with a second customer.
    addresses = [f"{random.Random(n).getrandbits(400):0100x}" for n in range(2_000)]
    rows = [{"customer_id": 1, "address": address} for address in addresses]
    raw_df = make_df(spark, [*rows, rows[0] | {"customer_id": 2}], "raw_customer")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    values_df = matcher._extract_attribute_values(raw_df, len(rows))
    assert (
        measure_stage_metrics(spark, lambda: matcher._keys(values_df)).rows_per_task
        < 10_000
    )
    (row,) = records(
        matcher.build_pair_features(make_df(spark, [(0, 1, 2)], "match_review"), raw_df)
    )
    assert row["evidence"][7] == 1.0
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_feature_seen_once_in_large_vocabulary_predicts_country(spark):
    def with_features(df, city):
        return df.withColumn(
            "clues", array(concat(lit("city:"), city), *map(lit, "abc"))
        )

    common_df = with_features(spark.range(140_000), floor(col("id") / 2).cast("string"))
    labelled_df = common_df.withColumn(
        "country", when(col("id") % 4 < 2, "Chad").otherwise("Peru")
    )
    rare_df = with_features(spark.range(1), lit("rare")).withColumn(
        "country", lit("Peru")
    )
    model = country_model.train_country_model(labelled_df.unionByName(rare_df))
    (row,) = records(country_model.predict_countries(model, rare_df.drop("country")))
    assert row["predicted_country"] == "Peru" and row["confidence"] > 0.9


def test_gibberish_names_are_flagged_with_small_training_set(spark):
    raw_df = read_input(spark, data_dir("sf0.001"), "raw_customer")
    # Two synthetic gibberish names and one real name.
    names = [{"first_name": name} for name in ("sdkjfhgk", "xqwertyu", "Liberty")]
    scored_df = score_junk(
        make_df(spark, names, "raw_customer"), learn_rare_bigrams(raw_df)
    )
    flagged = {
        row["first_name"] for row in records(scored_df) if row["junk_score"] >= 0.5
    }
    assert flagged == {"sdkjfhgk", "xqwertyu"}
    assert (
        score_junk(raw_df, learn_rare_bigrams(raw_df))
        .filter("junk_score >= 0.5")
        .count()
        < 0.03 * raw_df.count()
    )


def test_country_is_predicted_from_other_columns(spark, store):
    input_dir = data_dir("sf0.01")
    predictions_df = country_model.learned_country_fill(
        spark, input_dir, warehouse=store.storage.root
    )
    known_countries = {row["country"] for row in given("sf0.01", "known_country")}
    labels = {
        row["customer_id"]: row["country"]
        for row in given("sf0.01", "prior_silver")
        if row["country"] not in known_countries
        or row["created_at"] >= at("2024-01-01")
    }
    rows = collect_sorted(predictions_df)
    assert [row[0] for row in rows] == sorted(labels)
    assert all(
        country in known_countries and 0 <= confidence <= 1
        for _, country, confidence in rows
    )
    is_correct = [
        country == labels[key]
        for key, country, _ in rows
        if labels[key] in known_countries
    ]
    assert sum(is_correct) / len(is_correct) >= 0.9
    _, metrics = store.latest_model(country_model.MODEL_NAME)
    assert metrics["accuracy"] == pytest.approx(sum(is_correct) / len(is_correct))

    unlabelled_df = (
        read_input(spark, input_dir, "prior_silver")
        .drop("country")
        .join(predictions_df, "customer_id", "left_semi")
    )
    rescored_df = country_model.predict_countries(
        country_model.load_country_model(store),
        country_model.with_country_features(unlabelled_df),
    )
    assert_same_rows(rescored_df.select(predictions_df.columns), predictions_df)


@pytest.mark.parametrize(
    ("year", "expected"), [(2020, ("France", 1.0)), (2025, (None, None))]
)
def test_country_model_handles_one_or_zero_training_rows(
    spark, tmp_path, year, expected
):
    silver_rows = [
        (1, "", "", "", "Paris", "France", at(f"{year}-01-01"), ""),
        (2, "Unknown", "9", "Unknown", "Elsewhere", "?", at("2020-01-01"), ""),
    ]
    input_dir = write_tables(
        tmp_path, prior_silver=silver_rows, known_country=[("France", "33", None)]
    )
    assert collect_sorted(country_model.learned_country_fill(spark, input_dir))[-1] == (
        2,
        *expected,
    )


def test_synthetic_junk_scores_high_and_real_names_score_low(spark):
    raw_df = read_input(spark, data_dir("sf0.1"), "raw_customer")
    rare_bigrams = learn_rare_bigrams(raw_df)
    # Synthetic gibberish and placeholder names.
    rng = random.Random(2)
    gibberish = [
        "".join(rng.choices("sdfghjklcvbnm", k=rng.randrange(6, 12)))
        for _ in range(200)
    ]
    placeholders = [
        "Test",
        " test 12",
        "ASDFG",
        "qwerty",
        "xxx",
        "123",
        "\N{GRINNING FACE}",
        "dummy\t",
    ]
    non_junk = [
        "Liberty",
        "O'Neil",
        "J.",
        "Zo\xeb",
        "Ян",
        "Li",
        "Testa",
        "",
        "Unknown",
        None,
    ]

    def score_names(names):
        df = make_df(
            spark,
            [{"first_name": name, "last_name": "Kevri"} for name in names],
            "raw_customer",
        )
        return [row["junk_score"] for row in records(score_junk(df, rare_bigrams))]

    assert min(score_names(placeholders)) >= 0.5 > max(score_names(non_junk))
    assert sum(score >= 0.5 for score in score_names(gibberish)) >= 0.9 * len(gibberish)
    flagged_df = score_junk(raw_df, rare_bigrams).filter(col("junk_score") >= 0.5)
    assert 0 < flagged_df.count() < 0.02 * raw_df.count()
    assert flagged_df.filter(col("reasons") == "").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_junk_model_meets_held_out_precision_and_recall_thresholds(spark, store, scale):
    scored_df = junk.junk_record_scores(
        spark, data_dir(scale), warehouse=store.storage.root
    )
    scores = [row["junk_score"] for row in records(scored_df)]
    _, metrics = store.latest_model(junk.MODEL_NAME)
    held_out = [
        row
        for row in given(scale, "junk_review")
        if row["queued_at"] >= at("2025-10-01")
    ]
    assert metrics["held_out_rows"] == sum(
        row["is_junk"] is not None for row in held_out
    )
    assert metrics["precision"] >= 0.85 and metrics["recall"] >= 0.85
    assert len(scores) == len(given(scale, "raw_customer"))
    assert 0 < sum(score >= 0.5 for score in scores) < 0.03 * len(scores)


def test_pair_features_tolerate_one_typo_in_very_long_value(spark):
    long_text = "".join(random.Random(0).choices("abcd\N{GRINNING FACE}", k=100_000))
    addresses = [
        long_text,
        long_text[:70_000] + long_text[70_001:],
        f"x{long_text[1:-1]}x",
    ]
    rows = [
        {"customer_id": n, "address": address} for n, address in enumerate(addresses)
    ]
    pairs_df = make_df(spark, [(0, 1), (0, 2)], "left_id bigint, right_id bigint")
    features_df = matcher.build_pair_features(
        pairs_df, make_df(spark, rows, "raw_customer")
    )
    assert [max(features) for *_, features in collect_sorted(features_df)] == [0.8, 0.0]


def test_suggested_spec_cleanses_staging_table(spark):
    staged_df = read_input(spark, data_dir("sf0.1"), "staged_customer")
    suggestions = {s.column_name: s for s in suggest_column_rules(staged_df)}
    inferred = {
        name: (s.kind, s.role)
        for name, s in suggestions.items()
        if (s.kind, s.role) != ("text", "attribute")
    }
    assert inferred == {
        "stage_id": ("integer", "row_id"),
        "customer_id": ("integer", "key"),
        "created_at": ("time", "newest_by"),
        "email": ("email", "attribute"),
        "phone": ("phone", "attribute"),
    }
    clean_df = cleanse(
        staged_df,
        CleansingSpec.from_json(to_spec(list(suggestions.values())).to_json()),
    )
    assert dict(clean_df.dtypes).items() >= {
        ("customer_id", "bigint"),
        ("created_at", "timestamp_ntz"),
    }
    assert (
        clean_df.select("customer_id").distinct().count()
        == clean_df.dropna().count()
        == clean_df.count()
    )
    assert clean_df.count() > 0.5 * staged_df.count()


def test_suggests_spec_for_non_customer_schema(spark):
    spec = to_spec(
        suggest_column_rules(read_input(spark, data_dir("sf0.01"), "orders"))
    )
    assert (spec.keys, spec.newest_by, spec.tie_break[0]) == (
        ["o_custkey"],
        "o_orderdate",
        "o_orderkey desc",
    )
    assert not spec.rules


def test_suggests_rules_for_edge_case_columns(spark):
    dates = ["n/a" if n % 30 == 0 else f"0{n % 9 + 1}.01.2024" for n in range(200)]
    rows = [
        (f" {n % 40} ", date, f"{n}.5", None, f"a\t{n}") for n, date in enumerate(dates)
    ]
    df = make_df(
        spark, rows, "no string, seen string, price string, unused string, note string"
    )
    assert [(s.kind, s.role, s.rules) for s in suggest_column_rules(df)] == [
        ("integer", "key", "trim,integer"),
        ("time", "newest_by", "trim,time"),
        ("number", "attribute", "trim,number"),
        ("empty", "attribute", ""),
        ("text", "attribute", "single_space"),
    ]
    assert cleanse(df, to_spec(suggest_column_rules(df))).count() == 40
