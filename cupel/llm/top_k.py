"""Exact top-k search by inner product over a bit-sliced index.

Integer vectors are indexed in blocks, with one bitmap per attribute and bit. Queries are also
packed into blocks, and each pair of blocks is searched within a task: scores are summed with bitmap
arithmetic and the top rows are selected from the most significant slice down. Each task emits only
the top rows per query and block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from cupel.errors import SettingError
from cupel.llm import bit_slices
from cupel.llm.words import positions_within_segments
from cupel.session import get_parallelism
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized

INDEX_SCHEMA = "ids array<long>, bits int, attributes int, slices binary"

# Sized so that the sums for one query batch over one block fit in the CPU cache.
_QUERY_BATCH_SIZE = 32


def quantise(
    df: DataFrame, vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component cast to double, scaled and floored.

    Drops rows with a null id or vector, or with a null or non-finite component. Deduplicates by id,
    keeping the lexicographically greatest vector.
    """

    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x) < float("inf"), lit(False))

    valid_df = df.filter(col("vec_id").isNotNull() & forall(vector_col, is_finite))
    int_vector = transform(vector_col, lambda x: floor(x.cast("double") * scale))
    quantised_df = valid_df.select(
        col("vec_id").cast("long"), int_vector.alias("vector")
    )
    return quantised_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Index the output of `quantise`, one row per block. Shorter vectors are zero-padded."""

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows).sort_by("vec_id")
                values = _to_matrix(block["vector"])
                bits = bit_slices.signed_bit_width(_max_magnitude(values))
                yield pa.record_batch(
                    {
                        "ids": [block["vec_id"].to_numpy()],
                        "bits": pa.array([bits], pa.int32()),
                        "attributes": pa.array([values.shape[1]], pa.int32()),
                        "slices": [bit_slices.slice_rows(values, bits).tobytes()],
                    }
                )

    return vectors.select("vec_id", "vector").mapInArrow(index_blocks, INDEX_SCHEMA)


def search(
    index: DataFrame, queries: DataFrame, k: int, *, block_queries: int = 1024
) -> DataFrame:
    """Return each query's top k matches: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Both inputs should be materialized, as they are read twice. The row with the query's own id is
    excluded, and ties go to the smaller id. If there are fewer than k candidates, all are returned.
    Raises an error if a score could overflow 64 bits. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1:
        raise SettingError("k must be at least 1")
    num_partitions = get_parallelism(index.sparkSession)
    num_query_blocks = queries.count() // block_queries + 1
    # Split the index into shards (the `lane` column) and replicate each query block to every shard.
    num_shards = max(min(index.count(), -(-4 * num_partitions // num_query_blocks)), 1)
    query_blocks = queries.groupBy(
        pmod(xxhash64("vec_id"), num_query_blocks).alias("block")
    ).agg(collect_list(struct("vec_id", "vector")).alias("queries"))
    query_blocks = query_blocks.withColumn("lane", _explode_range(num_shards))
    index_blocks = index.withColumn("lane", pmod(xxhash64(col("ids")[0]), num_shards))
    index_blocks = index_blocks.withColumn(
        "block", _explode_range(num_query_blocks)
    ).repartition(num_partitions, "block", "lane")
    tiles = index_blocks.join(
        query_blocks.repartition(num_partitions, "block", "lane"), ["block", "lane"]
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _search_tile(batch.slice(row, 1), k + 1)

    candidates = tiles.mapInArrow(
        search_tiles, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    non_self_matches = candidates.filter(col("query_id") != col("vec_id"))
    ranked = non_self_matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each id that is a multiple of 100."""
    vectors = materialize(quantise(read_input(spark, data_dir, "embeddings")))
    index = materialize(build_index(vectors))
    queries = materialize(vectors.filter(col("vec_id") % 100 == 0))
    release_materialized(vectors)
    return search(index, queries, 10)


def _search_tile(tile: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    ids = tile["ids"][0].values.to_numpy()
    bits = tile["bits"][0].as_py()
    num_attributes = tile["attributes"][0].as_py()
    slices = np.frombuffer(tile["slices"][0].as_py(), np.uint64)
    slices = slices.reshape(bits, num_attributes, -(-len(ids) // 64))
    queries = tile["queries"][0].values
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, _QUERY_BATCH_SIZE)
        weights = _to_matrix(query_batch.field("vector"))[:, :num_attributes]
        score_bound = (
            int(np.abs(weights.astype(np.float64)).sum(axis=1).max()) + 1
        ) << (bits - 1)
        score_bits = bit_slices.signed_bit_width(score_bound)
        if score_bits > 64:
            raise OverflowError(
                "the scores might not fit 64 bits; quantise with a smaller scale"
            )
        sums = bit_slices.weighted_sums(slices, weights, score_bits)
        query_indices, row_indices = bit_slices.top_k_rows(sums, len(ids), k)
        yield pa.record_batch(
            {
                "query_id": query_batch.field("vec_id").take(query_indices),
                "vec_id": ids[row_indices],
                "score": bit_slices.read_values(sums, query_indices, row_indices),
            }
        )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    matrix[row_indices, positions_within_segments(lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _max_magnitude(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -1 - int(values.min(initial=0)))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))
