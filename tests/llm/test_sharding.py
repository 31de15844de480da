"""Tests for sharding: lossless round trips, balanced shards and a reproducible random order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, create_map, lit, struct

from cupel.llm.sharding import document_shards, shuffle_into_shards, write_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, given
from tests.support import data_dir, make_df, physical_plan, records, collect_sorted


def assert_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row["shard"] for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    positions = sorted((row["shard"], row["slot"]) for row in rows)
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_sample_documents_round_trip(spark):
    rows = records(document_shards(spark, data_dir("sf0.01")))
    assert_balanced_and_contiguous(rows, 16)
    source_texts = {doc["doc_id"]: doc["text"].encode() for doc in given("documents")}
    expected = [
        (n, len(text) + 1, zlib.crc32(text)) for n, text in sorted(source_texts.items())
    ]
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )


def test_order_is_random_and_depends_only_on_seed(spark, settings):
    def get_shuffled_ids(docs, seed):
        sharded_df = shuffle_into_shards(docs, 7, bucket_bytes=50_000, seed=seed)
        assert "Python" not in physical_plan(sharded_df)
        return [
            row[-1] for row in collect_sorted(sharded_df.select("shard", "slot", "id"))
        ]

    docs = spark.range(2_000)
    baseline_ids = get_shuffled_ids(docs, 1)
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        get_shuffled_ids(docs.repartition(5), 1)
        == baseline_ids
        != get_shuffled_ids(docs, 2)
    )
    assert sorted(baseline_ids) == list(range(2_000))
    assert abs(np.corrcoef(baseline_ids, range(2_000))[0, 1]) < 0.1
    assert abs(np.corrcoef(baseline_ids[1:], baseline_ids[:-1])[0, 1]) < 0.1


def test_edge_case_and_duplicate_rows_are_written_in_slot_order(spark, tmp_path):
    edge_rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [
        *edge_rows,
        (None, None, "x", None),
        (None, None, None, "x"),
        *[(9, "copy", "en", "s")] * 400,
    ]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    extra_columns = {
        "slot": lit("x"),
        "row": lit(1),
        "hash": create_map(lit("k"), lit(1)),
    }
    written_df = write_shards(
        docs.withColumns(extra_columns), str(tmp_path / "out"), 4, bucket_bytes=60_000
    )
    assert written_df.columns == [*docs.columns, "row", "hash", "shard", "slot"]
    assert collect_sorted(written_df.select(docs.columns)) == collect_sorted(docs)
    assert_balanced_and_contiguous(records(written_df), 4)
    slots_by_file = [
        pq.read_table(f)["slot"].to_pylist()
        for f in tmp_path.glob("out/shard=*/*.parquet")
    ]
    assert all(slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_by_file)
    assert max(map(len, slots_by_file)) < 80
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(tmp_path / "out"), 4)


def test_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_balanced_and_contiguous(records(shuffle_into_shards(spark.range(3), 16)), 16)
    assert write_shards(
        make_df(spark, [], DOCUMENT_SCHEMA), str(tmp_path / "out"), 16
    ).isEmpty()


def test_non_nullable_columns_round_trip(spark, tmp_path):
    docs = spark.range(20).withColumn("pair", struct(array("id").alias("ids"), "id"))
    assert collect_sorted(
        write_shards(docs, str(tmp_path / "out"), 3).select(docs.columns)
    ) == collect_sorted(docs)


def test_positions_match_concatenated_hash_buckets(spark):
    num_rows, num_shards, num_buckets = 500, 7, 11
    docs = spark.range(num_rows)
    sharded_rows = collect_sorted(
        shuffle_into_shards(docs, num_shards, bucket_bytes=10_000, seed=3)
    )
    hashes = dict(
        collect_sorted(docs.selectExpr("id", "xxhash64(xxhash64(3, id), 0L)"))
    )
    bucket_order = sorted(
        hashes, key=lambda row_id: (hashes[row_id] % num_buckets, hashes[row_id])
    )
    sorted_rows = sorted(sharded_rows, key=lambda row: row[1:])
    assert [shard for _, shard, _ in sorted_rows] == [
        n * num_shards // num_rows for n in range(num_rows)
    ]
    assert all(
        (hashes[row[0]] - hashes[n]) % num_buckets == 0
        for row, n in zip(sorted_rows, bucket_order)
    )
    # A uniform random permutation of each bucket has one fixed point on average.
    assert (
        sum(row[0] == n for row, n in zip(sorted_rows, bucket_order)) < 3 * num_buckets
    )


def test_slots_are_contiguous_when_consecutive_buckets_are_empty(spark):
    sharded_rows = records(shuffle_into_shards(spark.range(12), 5, bucket_bytes=20))
    assert sorted(row["id"] for row in sharded_rows) == list(range(12))
    assert_balanced_and_contiguous(sharded_rows, 5)
