"""Tests for Elias-Fano round trips and for the n-gram model against a Python reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cupel.llm import ngram_model
from cupel.llm.elias_fano import EliasFano
from cupel.llm.exchange import Exchange, pack, unpack
from cupel.llm.ngram_model import document_likelihoods, fit_and_score, fit_ngram_model
from cupel.llm.ngram_trie import Level, mapped_trie, path_sums, write_trie
from cupel.llm.smoothing import GROWTH_GRID, SCALE_GRID, Smoothing
from cupel.llm.words import stable_lexsort
from tests.llm.corpus import EDGE_CASE_TEXTS, given, generate_text
from tests.support import data_dir, make_df, records, collect_sorted

TEXT_SCHEMA = "doc_id bigint, text string"
INTEGER_LISTS = st.lists(st.integers(0, 40) | st.integers(0, 2**50), max_size=300)


class ReferenceModel:
    def __init__(self, texts, smoothing=Smoothing(40, 0.4, 200)):
        self.smoothing = smoothing
        self.counts = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.trigrams(text)
            for i in range(3)
        )
        self.words = {
            ngram[0]: n for ngram, n in self.counts.items() if len(ngram) == 1
        }
        self.total = sum(self.words.values())

    @staticmethod
    def trigrams(text):
        tokens = [None, None, *(text or "").encode().lower().split(), None]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, w):
        return (self.words.get(w, 0) + 1) / (self.total + len(self.words) + 1)

    def probability(self, v, u, w):
        context_count = self.words.get(u, 0)
        a = self.smoothing.bigram_prior(context_count)
        b = self.smoothing.trigram
        bigram = (self.counts[u, w] + a * self.unigram(w)) / (context_count + a)
        return (
            bigram
            if u is None
            else (self.counts[v, u, w] + b * bigram) / (self.counts[v, u] + b)
        )

    def left_out(self, smoothing):
        """Return the mean leave-one-out log probability under the bigram and trigram models."""
        trigrams = [ngram for ngram in self.counts if len(ngram) == 3]
        c = self.counts
        rows = [
            (c[v, u, w], c[v, u], c[u, w], c[u,], c[w,], u is None)
            for v, u, w in trigrams
        ]
        vuw, vu, uw, u, w, is_start = np.array(rows).T
        a = smoothing.bigram_prior(u)
        b = smoothing.trigram
        bigram = (uw - 1 + a * w / (self.total + len(self.words))) / (u - 1 + a)
        trigram = np.where(
            is_start, bigram, (vuw - 1 + b * bigram) / (np.maximum(vu - 1, 0) + b)
        )
        return [np.average(np.log(p), weights=vuw) for p in (bigram, trigram)]

    def check(self, text, n_tokens, n_known, base_score, score):
        ngrams = self.trigrams(text)
        assert (n_tokens, n_known) == (
            len(ngrams),
            sum(w in self.words for *_, w in ngrams),
        )
        assert base_score == pytest.approx(
            sum(math.log10(self.unigram(w)) for *_, w in ngrams)
        )
        exact_score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        assert score == pytest.approx(exact_score, abs=0.02 * n_tokens)


@for_all(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_round_trip_and_successor_lookup(numbers, probes):
    values = np.array(sorted(numbers), np.int64)
    queries = np.array(probes + numbers, np.int64)
    sequence = EliasFano.encode(values)
    index, is_match = sequence.successor(queries)
    assert (sequence.access(np.arange(len(values))) == values).all()
    assert (index == np.searchsorted(values, queries)).all() and (
        is_match == np.isin(queries, values)
    ).all()
    assert (unpack(pack([values, values // 3])) == [values, values // 3]).all()


@for_all(
    st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**61)] * 3), max_size=50)
)
def test_lexsort_is_stable_and_pack_round_trips_unsorted_signed_values(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert list(stable_lexsort(*columns)) == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    assert (unpack(pack(columns - 2**60)) == columns - 2**60).all()


@pytest.mark.parametrize("tasks", [1, 256, 257, 7_000, 65_537, 15_000_000])
def test_no_sender_writes_more_rows_than_the_fan_out(tasks):
    exchange = Exchange(tasks)
    sizes = [tasks, *exchange.spans]
    assert sizes[-1] == 1 and all(
        size <= 256 * span for size, span in zip(sizes, sizes[1:])
    )
    assert (
        len(exchange.dealt([np.linspace(0, tasks - 1, 20_000).astype(np.int64)], 9))
        <= 256
    )


def test_stored_trie_is_memory_mapped_and_children_are_scoped_to_their_context(
    tmp_path,
):
    parent_level = Level.build(np.array([0, 0, 0]), np.array([2, 5, 9]), np.zeros(3), 1)
    child_level = Level.build(
        np.array([0, 0, 2]), np.array([0, 3, 1]), np.array([1.0, 2.0, 4.0]), 3
    )
    write_trie([parent_level, child_level], f"file:{tmp_path}/trie")
    with mapped_trie(f"file://{tmp_path}/trie") as levels:
        assert not levels[1].keys.upper.flags.owndata
        paths = np.array(
            [[2, 0], [2, 3], [9, 1], [2, 5], [5, 1], [9, 0], [7, 0], [99, 99]]
        ).T
        assert list(path_sums(levels, paths)) == [1, 2, 4, 0, 0, 0, 0, 0]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(n, n, vocabulary=6) for n in range(20)])
    for context in [
        (None, None),
        (None, b"w1"),
        (b"w1", b"w2"),
        (b"new", b"w2"),
        (b"w1", b"new"),
    ]:
        assert sum(
            model.probability(*context, w) for w in [*model.words, b"new"]
        ) == pytest.approx(1)


def test_edge_case_scores_match_reference_across_many_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ngram_model, "TOKENS_PER_PART", 700)
    monkeypatch.setattr(ngram_model, "FAN_OUT", 3)
    monkeypatch.setattr(ngram_model, "COMMON_IDS", 16)
    train_texts = [
        *EDGE_CASE_TEXTS[:5],
        "A b",
        "A b",
        *(generate_text(n, 40, vocabulary=30) for n in range(100)),
    ]
    texts = [
        *train_texts,
        EDGE_CASE_TEXTS[-1],
        "w1 unseen w2 w3",
        generate_text(-1, 9_000, vocabulary=33),
    ]
    docs = make_df(spark, list(enumerate(texts)), TEXT_SCHEMA).withColumn(
        "chunk", lit("x")
    )
    train_df = docs.filter(col("doc_id") < len(train_texts)).repartition(3)
    model = fit_ngram_model(train_df, str(tmp_path), Smoothing(2, 0.4, 3))
    extra_df = make_df(spark, [(None, texts[0]), (5, texts[5])], TEXT_SCHEMA)
    rows = collect_sorted(
        model.score(docs.unionByName(extra_df, allowMissingColumns=True).repartition(5))
    )
    assert model.parts > 4 and len(rows) == len(texts) + 2
    reference = ReferenceModel(train_texts, model.smoothing)
    for doc_id, *scores in rows:
        reference.check(texts[doc_id or 0], *scores)


def test_estimated_smoothing_maximizes_likelihood_and_long_text_is_scored(
    spark, tmp_path
):
    def generate_markov_text(seed):
        # Second-order Markov chain: each synthetic word depends on the previous two.
        rng, words = random.Random(seed), [0, 0]
        for _ in range(80):
            words.append(
                rng.choice([3 * words[-1], words[-1] + words[-2], rng.randrange(99)])
                % 50
            )
        return " ".join(f"w{word}" for word in words)

    texts = [*map(generate_markov_text, range(200)), *EDGE_CASE_TEXTS]
    docs = make_df(spark, list(enumerate(texts)), TEXT_SCHEMA).coalesce(2)
    model, scores = fit_and_score(docs, col("doc_id") < 180, str(tmp_path))
    reference = ReferenceModel(texts[:180], model.smoothing)
    estimated = model.smoothing
    for doc_id, *values in collect_sorted(scores):
        reference.check(texts[doc_id], *values)
    bigram, trigram = reference.left_out(estimated)
    for scale in SCALE_GRID[:32:4]:
        assert all(
            reference.left_out(Smoothing(scale, g))[0] < bigram + 0.01
            for g in GROWTH_GRID[::3]
        )
        candidate = Smoothing(estimated.bigram, estimated.bigram_growth, scale)
        assert reference.left_out(candidate)[1] < trigram + 0.01
    assert trigram > bigram + 0.1


def test_held_out_sample_documents_score_above_unigram_baseline(spark, monkeypatch):
    texts = {doc["doc_id"]: doc["text"] for doc in given("documents")}
    fit_results = []

    def spy_fit_and_score(*args):
        fit_results.extend(fit_and_score(*args))
        return fit_results

    monkeypatch.setattr(ngram_model, "fit_and_score", spy_fit_and_score)
    rows = records(document_likelihoods(spark, data_dir("sf0.01")))
    train_texts = [
        text for n, text in texts.items() if zlib.crc32(str(n).encode()) % 7 != 2
    ]
    reference = ReferenceModel(train_texts, fit_results[0].smoothing)
    assert len(rows) == len(texts) and {row["train_tokens"] for row in rows} == {
        reference.total
    }
    held_out = [row for row in rows if row["held_out"]]
    for row in held_out:
        reference.check(
            texts[row["doc_id"]],
            *(row[n] for n in ("n_tokens", "n_known", "base_score", "score")),
        )
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.8 * len(
        held_out
    )


def test_empty_tables(spark, tmp_path):
    docs = make_df(spark, [(1, "a b")], TEXT_SCHEMA)
    model = fit_ngram_model(docs.limit(0), str(tmp_path))
    assert collect_sorted(model.score(docs)) == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(docs.limit(0)).isEmpty()
