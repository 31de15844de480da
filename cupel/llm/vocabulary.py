"""Assign word ids for a corpus of any size without collecting or broadcasting the vocabulary.

Texts are split into dictionary-encoded chunks: each stores its distinct words and its tokens as
compressed indices into them. Only the distinct words are counted and joined, so even the most
frequent word costs one row per chunk. Ids are assigned by descending frequency, so a word's count
can be derived from its id and most tokens have small ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    inline,
    monotonically_increasing_id,
    posexplode,
)

from cupel.llm.exchange import pack, unpack
from cupel.llm.tables import broadcast_if_small, with_global_row_number
from cupel.llm.words import rebatch_by_size, list_array, stable_lexsort, split_words
from cupel.operators.frames import total
from cupel.session import estimate_task_count
from cupel.sources.scratch import materialize, release_materialized

# Reserved ids for the end-of-text token and for out-of-vocabulary words.
END, UNKNOWN = 0, 1
_FIRST_WORD_ID = 2

_CHUNK_BYTES = 8 * 2**20
_CHUNK_SCHEMA = (
    "doc_ids array<long>, learn array<boolean>, lengths array<long>, words array<long>, "
    "counts array<long>, tokens binary, n_words long, n_tokens long, n_learned long"
)


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded counts by word id. N tokens have at most sqrt(2N) distinct counts."""

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]


@dataclass(frozen=True)
class Chunk:
    """Texts encoded as word ids: token i has the id `ids[codes[i]]`. Each text ends with END."""

    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray
    codes: np.ndarray
    learned: np.ndarray


@dataclass(frozen=True)
class Corpus:
    """Materialized chunks for `read_chunks`, numbered from 0 in the `task` column.

    `size` is the number of chunks and `tokens` is the total token count.
    """

    chunks: DataFrame
    size: int
    tokens: int


def tokenise_into_chunks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenise `text` into materialized chunks, counting words only where `is_training` is true.

    Words are identified by a 64-bit hash after ASCII lowercasing.
    """

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
            words = split_words(pc.ascii_lower(chunk["text"]))
            training_mask = chunk["learn"].to_numpy(zero_copy_only=False)
            training_codes = words.codes[np.repeat(training_mask, words.lengths)]
            freq_order = stable_lexsort(words.counts())[::-1]
            ranks = np.empty_like(freq_order)
            ranks[freq_order] = np.arange(1, len(freq_order) + 1)
            tokens = np.insert(ranks[words.codes], np.cumsum(words.lengths), 0)
            arrays = {
                "doc_ids": chunk["doc_id"],
                "learn": training_mask,
                "lengths": words.lengths + 1,
                "words": words.hashes().view(np.int64)[freq_order],
                "counts": np.bincount(training_codes, minlength=len(freq_order))[
                    freq_order
                ],
            }
            columns = {
                name: list_array(a, np.array([len(a)])) for name, a in arrays.items()
            }
            sizes = {
                "n_words": len(ranks),
                "n_tokens": len(tokens),
                "n_learned": training_mask.sum(),
            }
            scalars = {"tokens": pack([tokens]), **sizes}
            yield pa.record_batch(
                columns | {name: [value] for name, value in scalars.items()}
            )
        # The Python worker outlives the task and would otherwise hold on to this Arrow memory.
        pa.default_memory_pool().release_unused()

    input_df = docs.select(
        col("doc_id").cast("long"), "text", is_training.eqNullSafe(True).alias("learn")
    )
    chunks = input_df.mapInArrow(tokenise_batches, _CHUNK_SCHEMA)
    return materialize(chunks.withColumn("chunk", monotonically_increasing_id()))


def count_words(chunks: DataFrame) -> tuple[DataFrame, WordCounts]:
    """Return the materialized vocabulary (`word`, `id`) and the count for each word id."""
    spark = chunks.sparkSession
    num_rows, num_texts = chunks.agg(total("n_words"), total("n_learned")).first()
    chunk_counts = chunks.select(inline(arrays_zip("words", "counts"))).toDF(
        "word", "n"
    )
    by_word = chunk_counts.filter(col("n") > 0).repartition(
        estimate_task_count(spark, num_rows), "word"
    )
    word_totals = materialize(by_word.groupBy("word").agg(F.sum("n").alias("n")))
    histogram = (
        word_totals.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    freqs = histogram["n"].to_numpy()
    words_per_freq = histogram["count"].to_numpy()
    num_tasks = estimate_task_count(spark, int(words_per_freq.sum()))
    vocabulary = with_global_row_number(
        word_totals, "id", desc("n"), col("word"), tasks=num_tasks
    )
    release_materialized(word_totals)
    counts = WordCounts(
        np.concatenate(
            [
                [END, UNKNOWN],
                _FIRST_WORD_ID + np.cumsum(words_per_freq) - words_per_freq,
            ]
        ),
        np.concatenate([[num_texts, 0], freqs]),
        int(freqs @ words_per_freq) + num_texts,
        int(words_per_freq.sum()) + (num_texts > 0),
    )
    return vocabulary, counts


def encode_corpus(chunks: DataFrame, vocabulary: DataFrame) -> Corpus:
    """Materialize the chunks with their word ids attached, and release the input chunks."""

    def attach_word_ids(matches: pa.Table, chunk: pa.Table) -> pa.Table:
        ids = np.full(chunk["n_words"][0].as_py() + 1, UNKNOWN, np.int64)
        ids[0] = END
        ids[matches["place"].to_numpy() + 1] = matches["id"].to_numpy() + _FIRST_WORD_ID
        return chunk.append_column("ids", pa.array([pack([ids])]))

    num_chunks, num_rows, num_tokens = chunks.agg(
        count("*"), total("n_words"), total("n_tokens")
    ).first()
    chunk_numbers = with_global_row_number(chunks.select("chunk"), "task", col("chunk"))
    task = col("task").cast("int").alias("task")
    numbered_chunks = chunks.join(broadcast_if_small(chunk_numbers), "chunk")
    chunk_words = numbered_chunks.select(
        task, posexplode("words").alias("place", "word")
    )
    num_tasks = estimate_task_count(chunks.sparkSession, num_rows)
    lookup = (
        vocabulary.select("word", "id")
        .repartition(num_tasks, "word")
        .hint("shuffle_hash")
    )
    word_ids = (
        chunk_words.repartition(num_tasks, "word")
        .join(lookup, "word")
        .select("task", "place", "id")
    )
    payload = numbered_chunks.select(
        task, "doc_ids", "learn", "lengths", "tokens", "n_words"
    )
    left, right = (
        df.repartitionById(max(num_chunks, 1), "task").groupBy("task")
        for df in (word_ids, payload)
    )
    schema = f"{payload.schema.toNullable().toDDL()}, ids binary"
    encoded = materialize(left.cogroup(right).applyInArrow(attach_word_ids, schema))
    release_materialized(chunks, chunk_numbers)
    return Corpus(encoded, num_chunks, num_tokens)


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Deserialize each row of a `Corpus` into a `Chunk`."""
    for batch in batches:
        for row in range(len(batch)):
            (codes,), (ids,) = (
                unpack(batch[name][row].as_py()) for name in ("tokens", "ids")
            )
            doc_ids = batch["doc_ids"][row].values
            lengths = batch["lengths"][row].values.to_numpy()
            training_mask = np.repeat(
                batch["learn"][row].values.to_numpy(zero_copy_only=False), lengths
            )
            yield Chunk(
                batch["task"][row].as_py(), doc_ids, lengths, ids, codes, training_mask
            )
