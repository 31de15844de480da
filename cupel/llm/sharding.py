"""Shuffle a corpus into shards with equal row counts, using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in a task's memory. The
second applies a Fisher-Yates shuffle to each bucket, using Spark's `shuffle` function. The
concatenated buckets form a uniformly random permutation of the corpus, which is split into equal
ranges to make the shards. Everything runs in Spark SQL.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shuffle,
    struct,
    to_json,
    xxhash64,
)

from cupel.errors import SettingError
from cupel.llm.tables import broadcast_if_small, flatten_struct
from cupel.sources.files import read_input
from cupel.sources.scratch import (
    materialize,
    release_materialized,
    create_scratch_folder,
    shuffles_freed,
)

# Memory overhead per record in a bucket, in bytes.
_RECORD_OVERHEAD = 200


def shuffle_into_shards(
    docs: DataFrame, shards: int, *, bucket_bytes: int = 16 * 2**20, seed: int = 0
) -> DataFrame:
    """Assign each row of `docs` a zero-based `shard` and `slot` (its position in the shard).

    Shard row counts differ by at most one, and slots are contiguous. The order depends only on the
    rows, `bucket_bytes` and `seed`, not on partitioning or retries. A task holds a few copies of
    one bucket, so set `bucket_bytes` to about 5% of its heap. Duplicate rows and nulls are shuffled
    like any other data. Existing `shard` and `slot` columns are overwritten. Empty input gives an
    empty result. The shuffle is uniform, so identical texts are not colocated in one shard.
    """
    if shards < 1 or bucket_bytes < 1:
        raise SettingError("shards and bucket_bytes must be at least 1")
    records = docs.select(struct("*").alias("row"))
    hashable_fields = [
        f for f in docs.schema if "map<" not in f.dataType.simpleString()
    ]
    hash_columns = [col("row")[field.name] for field in hashable_fields]
    records = records.withColumn("hash", xxhash64(lit(seed), *hash_columns))
    row_bytes = sum(
        (_bytes(col("row")[f.name], f.dataType.simpleString()) for f in docs.schema),
        lit(0),
    )

    hash_counts = records.groupBy("hash").agg(
        count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
    )
    hash_counts = materialize(hash_counts)
    num_rows, total_bytes, max_copies = hash_counts.agg(
        F.sum("copies"), F.sum("bytes"), F.max("copies")
    ).first()
    num_rows = num_rows or 0
    num_buckets = ((total_bytes or 0) + num_rows * _RECORD_OVERHEAD) // bucket_bytes + 1
    if (max_copies or 0) > 1:
        # Duplicate rows share a hash. Deduplicate them here, then explode into numbered copies.
        release_materialized(hash_counts)
        records = hash_counts = materialize(
            records.groupBy("hash", "row").agg(count("*").alias("copies"))
        )
    else:
        records = records.withColumn("copies", lit(1).cast("long"))

    bucket_sizes = (
        _assign_buckets(hash_counts.select("hash", "copies"), num_buckets)
        .groupBy("bucket")
        .count()
    )
    offsets = materialize(_compute_bucket_offsets(bucket_sizes, num_buckets))
    if hash_counts is not records:
        release_materialized(hash_counts)

    # Pin each bucket to its own partition, because `shuffle` adds the partition id to its seed.
    bucketed = _assign_buckets(records, num_buckets).repartitionById(
        num_buckets, col("bucket")
    )
    bucketed = bucketed.groupBy("bucket").agg(
        collect_list(struct("ticket", "row")).alias("all")
    )
    sorted_rows = array_sort("all", _compare_shuffle_keys)
    shuffled = bucketed.select(
        "bucket", posexplode(shuffle(sorted_rows, seed * 2**32 % 2**62))
    )
    indexed = shuffled.join(broadcast_if_small(offsets), "bucket").select(
        "col.row", (col("offset") + col("pos")).alias("place")
    )
    shard = call_function("div", col("place") * shards, lit(max(num_rows, 1)))
    shard_start = call_function("div", shard * num_rows + shards - 1, lit(shards))
    return flatten_struct(
        indexed, "row", {"shard": shard.cast("int"), "slot": col("place") - shard_start}
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, **shuffle_options
) -> DataFrame:
    """Shuffle `docs`, write them to `path` as Parquet partitioned by `shard`, and read them back.

    Each file holds a sorted, contiguous range of slots. Fails if `path` already exists.
    """
    spark = docs.sparkSession
    sharded_df = shuffle_into_shards(docs, shards, **shuffle_options)
    with shuffles_freed(spark):
        sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
        sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    schema = sharded_df.schema.toNullable()
    return spark.read.schema(schema).parquet(path).to(schema)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shards, and return each stored row's position and checksum."""
    docs = read_input(spark, data_dir, "documents")
    written_df = write_shards(docs, f"{create_scratch_folder(spark)}/shards", 16)
    text = coalesce("text", lit("")).cast("binary")
    return written_df.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _assign_buckets(records: DataFrame, num_buckets: int) -> DataFrame:
    """Explode to one row per copy, with its shuffle key (`ticket`) and `bucket`. The explode runs
    in two stages to bound the array size for heavily duplicated rows.
    """
    copies, block_size = col("copies"), 2**16
    zero = lit(0).cast("long")
    blocks = records.withColumn(
        "run", explode(sequence(zero, copies - 1, lit(block_size)))
    )
    copy_idx = explode(sequence("run", least(col("run") + block_size, copies) - 1))
    keyed_df = blocks.withColumn("copy", copy_idx).withColumn(
        "ticket", xxhash64("hash", "copy")
    )
    bucket = pmod("ticket", lit(num_buckets)).cast("int")
    return keyed_df.drop("hash", "copies", "run", "copy").withColumn("bucket", bucket)


def _compute_bucket_offsets(sizes: DataFrame, num_buckets: int) -> DataFrame:
    """Compute row offsets with a two-level prefix sum, so each window spans ~sqrt(n) entries."""
    row_count = col("count")
    block_id = call_function("div", col("bucket"), lit(math.isqrt(num_buckets)))
    sizes = sizes.withColumn("run", block_id)
    block_sizes = sizes.groupBy("run").agg(F.sum(row_count).alias("count"))
    block_starts = block_sizes.select(
        "run", (F.sum(row_count).over(Window.orderBy("run")) - row_count).alias("start")
    )
    offset_in_block = (
        F.sum(row_count).over(Window.partitionBy("run").orderBy("bucket")) - row_count
    )
    # Safe to broadcast: bucket ids have 31 bits, so there are fewer than 50,000 blocks.
    joined_df = sizes.join(broadcast(block_starts), "run")
    return joined_df.select("bucket", (col("start") + offset_in_block).alias("offset"))


def _compare_shuffle_keys(one: Column, other: Column) -> Column:
    left_key = one["ticket"]
    right_key = other["ticket"]
    return (left_key > right_key).cast("int") - (left_key < right_key).cast("int")


def _bytes(value: Column, type_name: str) -> Column:
    if type_name in ("string", "binary") or "<" in type_name:
        serialised = value if "<" not in type_name else to_json(value)
        return coalesce(octet_length(serialised), lit(0)).cast("long") + 8
    return lit(8)
