"""Tests for the gram index and spelling groups against a brute-force search of synthetic words."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql.functions import lit

from cupel.llm.gram_index import (
    MAX_POSTING_LIST_SIZE,
    build_gram_index,
    merge_posting_lists,
    find_one_edit_pairs,
)
from cupel.llm.spelling import group_spellings, word_occurrences
from tests.llm.corpus import EDGE_CASE_TEXTS, given
from tests.support import data_dir, make_df, records, collect_sorted


def is_within_one_edit(left, right):
    short, long = sorted((left, right), key=len)
    if short == long or len(long) - len(short) > 1:
        return False
    edit_pos = next(
        (i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short)
    )
    return short[edit_pos + (len(short) == len(long)) :] == long[edit_pos + 1 :]


def runs(text):
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [word.encode().lower().decode() for word in words]


def reference_spelling_groups(occurrences):
    counts = {
        w: n for w, n in Counter(occurrences).items() if w and len(w) >= 7 and n >= 2
    }
    words_by_pattern = defaultdict(set)
    neighbors = defaultdict(set)
    for word in counts:
        for pos in range(len(word) + 1):
            words_by_pattern[word[:pos], word[pos + 1 :]].add(word)
            words_by_pattern[word[:pos], word[pos:]].add(word)
    for group in words_by_pattern.values():
        for word in group:
            neighbors[word] |= group - {word}
    top_neighbor = {
        w: min(neighbors[w], key=lambda o: (-counts[o], o))
        for w in counts
        if neighbors[w]
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def make_word_df(spark, words):
    return make_df(
        spark, [(word, n) for n, word in enumerate(words)], "word string, id bigint"
    )


@pytest.mark.parametrize(("max_list", "gram_sizes"), [(2, (1, 3, 5)), (60, (2, 3, 4))])
def test_finds_each_one_edit_pair_exactly_once(spark, max_list, gram_sizes):
    rng = random.Random(1)
    words = {"".join(w) for length in range(1, 8) for w in product("ab", repeat=length)}
    for length in [*range(3, 40), 300]:
        word = "".join(rng.choices("abcdé😀 ", k=length))
        for pos in rng.sample(range(length), 3) + [0, length - 1]:
            words |= {
                word[:pos] + inserted + word[pos + num_deleted :]
                for inserted in ("", "a")
                for num_deleted in (0, 1)
            }
    words |= {"x" * 20_000, "x" * 19_999, "x" * 9_000 + "y" + "x" * 10_999}
    words_df = make_word_df(spark, [*words, "abab", None, ""])
    actual = [
        tuple(sorted(pair))
        for pair in collect_sorted(find_one_edit_pairs(words_df, max_list, gram_sizes))
    ]
    assert sorted(actual) == [
        pair for pair in combinations(sorted(words), 2) if is_within_one_edit(*pair)
    ]


def test_posting_lists_stay_short_and_bounds_hold_with_long_common_prefix(spark):
    rng = random.Random(2)
    words = sorted(
        {"stem" * 10 + "".join(rng.choices("abcdefghij", k=6)) for _ in range(1_500)}
    )
    postings = build_gram_index(make_word_df(spark, words))
    rows = records(postings)
    list_sizes = Counter(row["gram"] for row in rows if row["size"] < len(words[0]))
    assert (
        max(list_sizes.values()) <= MAX_POSTING_LIST_SIZE
        and len({row["size"] for row in rows}) > 3
    )
    assert merge_posting_lists(postings).count() < 5 * len(words)

    cyclic_length = len(words[0]) + 1
    gram_counts = Counter()
    coverage = defaultdict(Counter)
    for row in rows:
        gram_counts[row["id"]] += 1
        coverage[row["id"]].update(
            (row["start"] + i) % cyclic_length for i in range(row["size"])
        )
    for word_id, unaffected in {(row["id"], row["unaffected"]) for row in rows}:
        assert unaffected == gram_counts[word_id] - max(coverage[word_id].values()) >= 1


def test_grouping_handles_chains_ties_and_thresholds(spark):
    counts = {
        "spelling": 2_000,
        "speling": 200,
        "spelins": 20,
        "spelink": 19,
        "spexins": 2,
    }
    counts |= {"tiedaaé": 30, "tiedaaz": 30, "tiedaaa": 3, "tiedaab": 4, "onlyonce": 1}
    counts |= {"tiedaa": 900, None: 5, "": 5, "faraway": 2}
    occurrences = list(Counter(counts).elements())
    words_df = make_word_df(spark, occurrences).withColumns(
        {"n": lit(0), "count": lit("x")}
    )
    rows = collect_sorted(group_spellings(words_df))
    assert rows == reference_spelling_groups(occurrences)
    assert ("spexins", "spelins", "spelling", 2, 1, 20) in rows
    assert ("tiedaaa", "tiedaaz", "tiedaaz", 3, 3, 30) in rows
    assert group_spellings(words_df.limit(0)).isEmpty()


def test_words_are_maximal_letter_runs_with_only_ascii_lowercased(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLIERS Straßen-bahnen9Kilometer shorter āāāāāāāā"]
    docs = make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")
    expected = [
        (n, word)
        for n, text in enumerate(texts)
        for word in runs(text)
        if len(word) >= 7
    ]
    assert collect_sorted(word_occurrences(docs.withColumn("run", lit(1)))) == sorted(
        expected
    )
    assert (7, "Écoliers") in expected


def test_spelling_groups_match_reference_on_sample_data(spark):
    occurrences = [word for doc in given("documents") for word in runs(doc["text"])]
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = collect_sorted(group_spellings(word_occurrences(docs)))
    assert rows == reference_spelling_groups(occurrences) and any(
        parent for _, parent, *_ in rows
    )
