"""Tests for each stage of the corpus pipeline, using synthetic documents with known defects."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cupel.errors import SettingError
from cupel.sources.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, replace_random_words, generate_text
from tests.support import make_arrow_table, records

BENCHMARK_ITEM = generate_text(999, 30)


def write_data_dir(path, rows):
    pq.write_table(make_arrow_table(rows, DOCUMENT_SCHEMA), path / "documents.parquet")
    pq.write_table(
        make_arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 90), "en", ["a", "b", "b", None][n % 4]) for n in range(60)
    ]
    clean_rows[7] = (7, clean_rows[7][1], None, None)
    bad_rows = [
        (100, None, "en", "a"),
        (101, "12 + 34", "en", "a"),
        (102, clean_rows[0][1], "en", "b"),
        (103, replace_random_words(clean_rows[1][1], 1, 1), "en", "a"),
        (
            104,
            f"{generate_text(104, 150_000)} {BENCHMARK_ITEM} {generate_text(105, 500)}",
            "en",
            "a",
        ),
    ]
    input_dir = write_data_dir(tmp_path, [*clean_rows, *bad_rows, clean_rows[2]])
    docs, ids_by_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    colliding_columns = (
        "row guess size copy key hash words item node rate count".split()
    )
    docs = docs.withColumns({name: lit(name) for name in colliding_columns})
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, input_dir))
        assert output_df.dtypes == docs.dtypes + [
            ("shard", "int"),
            ("slot", "bigint"),
        ] * (name == "sharding")
        docs = output_df
        ids_by_stage.append(sorted(row["doc_id"] for row in records(docs)))
    identified, deduplicated, decontaminated, mixed, sharded = ids_by_stage
    assert identified == sorted([*range(60), 2, 102, 103, 104])
    assert deduplicated == [*range(60), 104] and decontaminated == list(range(60))
    assert len(mixed) == 90 and mixed == sharded
    assert all(mixed.count(n) == 2 for n in range(0, 60, 4))
    assert all(row["lang"] == "en" for row in records(docs))
    assert all(row[name] == name for row in records(docs) for name in colliding_columns)


def test_corpus_without_language_labels_raises_instead_of_dropping_all_rows(
    spark, tmp_path
):
    input_dir = write_data_dir(
        tmp_path, [(n, generate_text(n, 20), None, "a") for n in range(5)]
    )
    with pytest.raises(SettingError, match="no language"):
        corpus_pipeline.run(spark, input_dir)


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).isEmpty()
