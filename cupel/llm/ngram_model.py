"""A trigram language model over a whole corpus, stored as Elias-Fano tries.

Each order is smoothed with a Dirichlet prior on the next lower one (MacKay and Peto, 1995):

    P(w)       = (c(w) + 1) / (N + V + 1), where all unknown words are one word of count 0
    P(w | u)   = (c(u w) + a(u) P(w)) / (c(u) + a(u))
    P(w | v u) = (c(v u w) + b P(w | u)) / (c(v u) + b)

The log probability decomposes into unigram, bigram and trigram terms. Unigram terms are computed
from the word id. The others are the quantised values along the trie path u, w, v. Tries are
hash-partitioned by bigram, so a common word is spread over all partitions. A bigram of two common
words is replicated to every partition, and its trigrams are distributed across them. In both
training and scoring, each chunk of texts deduplicates its paths before the shuffle. No task loads
the entire model.
"""

import dataclasses
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from cupel.llm.exchange import (
    FAN_OUT,
    PACKED_ROW_SCHEMA,
    Columns,
    Exchange,
    by_destination,
    pack,
    received,
    unpack,
)
from cupel.llm.ngram_trie import Level, mapped_trie, path_sums, write_trie
from cupel.llm.smoothing import NUM_BINS, Smoothing, assign_bins, fit_prior
from cupel.llm.tables import in_fold
from cupel.llm.vocabulary import (
    END,
    Chunk,
    Corpus,
    WordCounts,
    tokenise_into_chunks,
    count_words,
    read_chunks,
    encode_corpus,
)
from cupel.llm.words import run_start_mask, mixed, segment_sums, stable_lexsort
from cupel.sources.files import read_input
from cupel.sources.scratch import (
    materialize,
    release_materialized,
    create_scratch_folder,
)
from cupel.sources.storage import Storage

# Target number of tokens per task, both for building a trie and for lookups.
TOKENS_PER_PART = 1_000_000
# Ids below this are common words. A bigram with any other word covers under 0.4% of the tokens.
COMMON_IDS = 256

# Fixed-point scale for shuffling log-probability terms. It is finer than their quantisation.
_UNITS = 256
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """A fitted trigram model. `tries` lists the `file` and size in `bytes` of each `part`."""

    vocabulary: DataFrame
    counts: WordCounts
    tries: DataFrame
    parts: int
    smoothing: Smoothing

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

        `score` is the log10 probability of the untruncated text, including its end token.
        `base_score` is the same under the unigram model alone. Null text is treated as empty and
        has only the end token. Rows with null or duplicate ids are scored normally. Other columns
        are ignored, and empty input gives an empty result.
        """
        return _score_corpus(
            self, encode_corpus(tokenise_into_chunks(docs, lit(False)), self.vocabulary)
        )


def fit_ngram_model(
    docs: DataFrame, folder: str, smoothing: Smoothing | None = None
) -> NgramModel:
    """Count all n-grams in `text` and write the tries to `folder`, which must be shared storage.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. If
    `smoothing` is omitted, it is estimated from the counts. Null text is treated as empty, and
    duplicate rows are counted each time they occur. With empty input, every token is unknown and
    has probability 1. Each task attempt writes its own file, and the model only references files
    from successful attempts.
    """
    model, corpus = _fit(docs, lit(True), folder, smoothing)
    release_materialized(corpus.chunks)
    return model


def fit_and_score(
    docs: DataFrame, learn: Column, folder: str, smoothing: Smoothing | None = None
) -> tuple[NgramModel, DataFrame]:
    """Fit a model on the rows where `learn` is true and score all rows, scanning `docs` once."""
    model, corpus = _fit(docs, learn, folder, smoothing)
    return model, _score_corpus(model, corpus)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log probability of every document, holding out one seventh from training."""
    docs = read_input(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = in_fold(7, 2)
    model, scores = fit_and_score(docs, ~held_out, create_scratch_folder(spark))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


@dataclass(frozen=True)
class _TrigramPartition:
    """One partition's distinct trigrams `v u w` and their counts `n`, sorted by u, w and v."""

    u: np.ndarray
    w: np.ndarray
    v: np.ndarray
    n: np.ndarray

    @cached_property
    def starts_bigram(self) -> np.ndarray:
        return run_start_mask(self.u, self.w)

    def bigrams(self, common_counts: np.ndarray) -> list[np.ndarray]:
        """Return each bigram's u and w, its count in this partition, and its corpus-wide count."""
        starts = np.flatnonzero(self.starts_bigram)
        u, w = self.u[starts], self.w[starts]
        local_counts = np.diff(
            np.append(0, np.cumsum(self.n))[np.append(starts, len(self.n))]
        )
        global_counts = local_counts.copy()
        is_common = _is_common_bigram(u, w)
        global_counts[is_common] = common_counts[u[is_common], w[is_common]]
        return [u, w, local_counts, global_counts]

    def levels(
        self, counts: WordCounts, common_counts: np.ndarray, smoothing: Smoothing
    ) -> list[Level]:
        u, w, _, bigram_counts = self.bigrams(common_counts)
        is_new_context = run_start_mask(u)
        contexts = u[is_new_context]
        context_idx = np.cumsum(is_new_context) - 1
        context_counts = counts.of(contexts)
        prior = smoothing.bigram_prior(context_counts)
        pseudo_counts = prior[context_idx] * _unigram_probability(counts.of(w), counts)
        probability = (bigram_counts + pseudo_counts) / (context_counts + prior)[
            context_idx
        ]
        # A bigram's term combines its gain over the unigram with the next token's backoff weight.
        backoff = np.where(
            w == END, 1.0, smoothing.trigram / (bigram_counts + smoothing.trigram)
        )
        bigram_terms = np.log10((1 + bigram_counts / pseudo_counts) * backoff)
        is_trigram = (self.u != END) & (self.n > 0)
        bigram_idx = (np.cumsum(self.starts_bigram) - 1)[is_trigram]
        trigram_terms = np.log10(
            1 + self.n[is_trigram] / (smoothing.trigram * probability[bigram_idx])
        )
        return [
            Level.build(np.zeros_like(contexts), contexts, np.zeros(len(contexts)), 1),
            Level.build(context_idx, w, bigram_terms, len(contexts)),
            Level.build(bigram_idx, self.v[is_trigram], trigram_terms, len(w)),
        ]


def _fit(
    docs: DataFrame, learn: Column, folder: str, smoothing: Smoothing | None
) -> tuple[NgramModel, Corpus]:
    storage = Storage(docs.sparkSession, folder)
    storage.make_folder()
    root_uri = storage.uri()
    chunks = tokenise_into_chunks(docs, learn)
    vocabulary, counts = count_words(chunks)
    corpus = encode_corpus(chunks, vocabulary)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    parts = max(
        counts.tokens // TOKENS_PER_PART + 1, min(parallelism, counts.tokens // 100_000)
    )
    common_counts = _count_common_bigrams(corpus)
    trigrams_df = _count_trigrams(corpus, parts, common_counts)
    smoothing = smoothing or _estimate_smoothing(trigrams_df, counts, common_counts)

    def build_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, part in _read_partitions(batches):
            file_uri = f"{root_uri}/trie-{part_id:05}-{uuid.uuid4().hex}.arrow"
            size = write_trie(part.levels(counts, common_counts, smoothing), file_uri)
            yield pa.record_batch(
                {"part": np.int32([part_id]), "file": [file_uri], "bytes": [size]}
            )

    tries = materialize(
        trigrams_df.mapInArrow(build_tries, "part int, file string, bytes long")
    )
    release_materialized(trigrams_df)
    return NgramModel(vocabulary, counts, tries, parts, smoothing), corpus


def _count_common_bigrams(corpus: Corpus) -> np.ndarray:
    """Count the bigrams of two common words, as a square matrix indexed by word id."""

    def bin_common_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, None]]:
        for chunk in read_chunks(batches):
            u, w, _ = _build_trie_paths(chunk)
            mask = chunk.learned & _is_common_bigram(u, w)
            yield u[mask] * COMMON_IDS + w[mask], None

    return _sum_histograms(corpus.chunks, bin_common_bigrams, COMMON_IDS**2).reshape(
        COMMON_IDS, COMMON_IDS
    )


def _count_trigrams(corpus: Corpus, parts: int, common_counts: np.ndarray) -> DataFrame:
    """Materialize one row per partition, holding the packed columns of its `_TrigramPartition`."""
    exchange = Exchange(parts, FAN_OUT)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in read_chunks(batches):
            paths = [column[chunk.learned] for column in _build_trie_paths(chunk)]
            partial_counts = _sum_by_key(
                [_assign_partitions(*paths, parts), *paths, np.ones_like(paths[0])]
            )
            yield exchange.dealt(partial_counts, chunk.number)

    def merge_counts(rows: pa.Table, part: pa.Table) -> pa.Table:
        u, w = np.nonzero(common_counts)
        columns = np.stack([u, w, np.full_like(u, END), np.zeros_like(u)])
        if len(rows):
            columns = np.concatenate([columns, received(rows)[1:]], axis=1)
        return pa.table({"task": part["task"], "packed": [pack(_sum_by_key(columns))]})

    shuffled = exchange.delivered(
        corpus.chunks.mapInArrow(emit_partial_counts, PACKED_ROW_SCHEMA), _sum_by_key
    )
    part_ids = corpus.chunks.sparkSession.range(parts).select(
        col("id").cast("int").alias("task")
    )
    return materialize(
        shuffled.cogroup(exchange.beside(part_ids)).applyInArrow(
            merge_counts, PACKED_ROW_SCHEMA
        )
    )


def _estimate_smoothing(
    trigrams_df: DataFrame, counts: WordCounts, common_counts: np.ndarray
) -> Smoothing:
    """Estimate the prior a from all tokens, and b from the tokens that follow a common bigram.

    Only common bigrams have their counts available in every partition.
    """

    def leave_one_out_unigram(w: np.ndarray) -> np.ndarray:
        return counts.of(w) / (counts.tokens + counts.distinct)

    def bin_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, part in _read_partitions(batches):
            u, w, local_counts, global_counts = part.bigrams(common_counts)
            yield assign_bins(
                global_counts - 1, counts.of(u) - 1, leave_one_out_unigram(w)
            ), local_counts

    smoothing = Smoothing(
        *fit_prior(_sum_histograms(trigrams_df, bin_bigrams, NUM_BINS))
    )

    def bin_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, part in _read_partitions(batches):
            rows = np.flatnonzero(
                _is_common_bigram(part.v, part.u) & (part.u != END) & (part.n > 0)
            )
            u = part.u[rows]
            w = part.w[rows]
            v = part.v[rows]
            n = part.n[rows]
            bigram_counts = part.bigrams(common_counts)[-1][
                np.cumsum(part.starts_bigram)[rows] - 1
            ]
            context_counts = counts.of(u)
            prior = smoothing.bigram_prior(context_counts)
            lower_order = (bigram_counts - 1 + prior * leave_one_out_unigram(w)) / (
                context_counts - 1 + prior
            )
            yield assign_bins(n - 1, common_counts[v, u] - 1, lower_order), n

    trigram_prior, _ = fit_prior(
        _sum_histograms(trigrams_df, bin_trigrams, NUM_BINS), growths=[0]
    )
    return dataclasses.replace(smoothing, trigram=trigram_prior)


def _sum_histograms(rows: DataFrame, bin_fn: Callable, size: int) -> np.ndarray:
    """Aggregate the (bins, weights) pairs that `bin_fn` yields into a histogram of `size` bins."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (np.bincount(*weighted_bins, size) for weighted_bins in bin_fn(batches)),
            np.zeros(size),
        )
        nonzero_bins = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_bins, "n": sums[nonzero_bins].astype(np.int64)}
        )

    bin_totals = (
        rows.mapInArrow(build_histogram, "place long, n long")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    histogram = np.zeros(size, np.int64)
    histogram[bin_totals[0].to_numpy()] = bin_totals[1].to_numpy()
    return histogram


def _score_corpus(model: NgramModel, corpus: Corpus) -> DataFrame:
    """Score each chunk by looking up its distinct paths in the tries, then release the corpus."""
    counts = model.counts
    parts = model.parts
    smoothing = model.smoothing
    # Split a partition's lookups across several tasks when there are too many for one.
    tasks_per_part = corpus.tokens // (2 * parts * TOKENS_PER_PART) + 1
    trie_exchange = Exchange(parts * tasks_per_part, FAN_OUT)
    chunk_exchange = Exchange(corpus.size, FAN_OUT)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in read_chunks(batches):
            (part_ids, *paths), _ = _build_lookup_requests(chunk, parts)
            request_keys = np.full_like(part_ids, chunk.number), np.arange(
                len(part_ids)
            )
            task_ids = part_ids * tasks_per_part + chunk.number % tasks_per_part
            yield trie_exchange.dealt([task_ids, *request_keys, *paths], chunk.number)

    def look_up_terms(request_rows: pa.Table, trie: pa.Table) -> pa.Table:
        if not len(request_rows):
            return request_rows
        task_ids, chunk_ids, request_idx, *paths = received(request_rows)
        with mapped_trie(trie["file"][0].as_py()) as levels:
            terms = np.rint(path_sums(levels, paths) * _UNITS).astype(np.int64)
        return pa.table(
            chunk_exchange.dealt(
                by_destination([chunk_ids, request_idx, terms]), task_ids[0]
            )
        )

    def score_chunk(response_rows: pa.Table, chunk_rows: pa.Table) -> pa.Table:
        (chunk,) = read_chunks(chunk_rows.to_batches())
        _, request_idx, terms = received(response_rows)
        ordered_terms = np.empty_like(terms)
        ordered_terms[request_idx] = terms
        sums = segment_sums(
            ordered_terms[_build_lookup_requests(chunk, parts)[1]], chunk.lengths
        )
        return _scores(chunk, sums / _UNITS, counts, smoothing)

    first_task = col("part") * tasks_per_part
    tasks = explode(sequence(first_task, first_task + tasks_per_part - 1)).alias("task")
    requests = trie_exchange.delivered(
        corpus.chunks.mapInArrow(emit_requests, PACKED_ROW_SCHEMA)
    )
    requests_by_trie = requests.cogroup(
        trie_exchange.beside(model.tries.select(tasks, "file"))
    )
    responses = materialize(
        requests_by_trie.applyInArrow(look_up_terms, PACKED_ROW_SCHEMA)
    )
    responses_by_chunk = chunk_exchange.delivered(responses).cogroup(
        chunk_exchange.beside(corpus.chunks)
    )
    scores = materialize(responses_by_chunk.applyInArrow(score_chunk, _SCORES_SCHEMA))
    release_materialized(corpus.chunks, responses)
    return scores


def _read_partitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, _TrigramPartition]]:
    for batch in batches:
        for part_id, packed in zip(batch["task"], batch["packed"], strict=True):
            yield part_id.as_py(), _TrigramPartition(*unpack(packed.as_py()))


def _build_trie_paths(chunk: Chunk) -> list[np.ndarray]:
    """Return the path [u, w, v] for each token w, where u precedes w and v precedes u.

    END also marks the start of a text, so context never crosses a text boundary.
    """
    w = chunk.ids[chunk.codes]
    u = np.roll(w, 1)
    return [u, w, np.where(u == END, END, np.roll(u, 1))]


def _is_common_bigram(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one < COMMON_IDS) & (other < COMMON_IDS)


def _assign_partitions(
    u: np.ndarray, w: np.ndarray, v: np.ndarray, parts: int
) -> np.ndarray:
    key = (u << 32) ^ w ^ ((v * _is_common_bigram(u, w)) << 8)
    return (((mixed(key.view(np.uint64)) >> 32) * np.uint64(parts)) >> 32).view(
        np.int64
    )


def _build_lookup_requests(chunk: Chunk, parts: int) -> tuple[Columns, np.ndarray]:
    """Return the sorted, distinct (partition, u, w, v) rows and each token's index into them."""
    paths = _build_trie_paths(chunk)
    columns = [_assign_partitions(*paths, parts), *paths]
    order = stable_lexsort(*columns)
    is_new = run_start_mask(*(column[order] for column in paths))
    unique_idx = order[is_new]
    inverse_idx = np.empty_like(order)
    inverse_idx[order] = np.cumsum(is_new) - 1
    return [column[unique_idx] for column in columns], inverse_idx


def _sum_by_key(columns: Columns) -> Columns:
    """Sum the last column, grouped and sorted by all the other columns."""
    order = stable_lexsort(*columns[:-1])
    keys = [column[order] for column in columns[:-1]]
    group_ends = np.flatnonzero(np.roll(run_start_mask(*keys), -1))
    return [
        *(key[group_ends] for key in keys),
        np.diff(np.cumsum(columns[-1][order])[group_ends], prepend=0),
    ]


def _scores(
    chunk: Chunk, ngram_terms: np.ndarray, counts: WordCounts, smoothing: Smoothing
) -> pa.Table:
    """Compute final scores by adding the unigram and backoff terms, which need no trie lookup.

    A text's tokens are also its contexts, with the end token standing in for the start token.
    """

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values[chunk.codes], chunk.lengths)

    unigram_counts = counts.of(chunk.ids)
    prior = smoothing.bigram_prior(unigram_counts)
    base_score = sum_per_text(np.log10(_unigram_probability(unigram_counts, counts)))
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_tokens": chunk.lengths,
            "n_known": sum_per_text((unigram_counts > 0).astype(np.int64)),
            "base_score": base_score,
            "score": base_score
            + sum_per_text(np.log10(prior / (unigram_counts + prior)))
            + ngram_terms,
        }
    )


def _unigram_probability(seen: np.ndarray, counts: WordCounts) -> np.ndarray:
    return (seen + 1) / (counts.tokens + counts.distinct + 1)
