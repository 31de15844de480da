"""Tests for token counting, validated against an independent unigram tokenizer."""

import os
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from cupel.llm.token_counts import (
    DEFAULT_MODEL,
    UnigramCounter,
    count_tokens,
    document_token_counts,
    load_pieces,
    build_trie_levels,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, given
from tests.support import data_dir, make_df, records, collect_sorted

MODEL_FILE = str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)
SMALL_VOCAB = {"a": -2.0, "b": -2.5, "ab": -4.5, "aba": -3.0, "bé": -1.25, "éé": -9.0}


def enumerate_segmentations(text):
    """Return (score, token count) for every segmentation using SMALL_VOCAB with byte fallback."""
    if not text:
        return [(0.0, 0)]
    steps = [
        (len(piece), score, 1)
        for piece, score in SMALL_VOCAB.items()
        if text.startswith(piece)
    ]
    if text[0] not in SMALL_VOCAB:
        steps.append((1, -19.0, len(text[0].encode())))
    return [
        (s + score, n + count)
        for i, score, count in steps
        for s, n in enumerate_segmentations(text[i:])
    ]


@for_all(st.lists(st.text("abé\U0001f600", min_size=1, max_size=9), max_size=12))
def test_forward_scores_match_best_segmentation(pretokens):
    for text, count, score in zip(
        pretokens, *UnigramCounter(SMALL_VOCAB).solve(pretokens), strict=True
    ):
        segmentations = enumerate_segmentations(text)
        assert (score, count) in segmentations and score == max(segmentations)[0]


def test_trie_shares_nodes_for_common_prefixes():
    assert [
        len(level.parents)
        for level in build_trie_levels(["abc", "abd", "ab", "x", "abc"])
    ] == [2, 1, 2]


def test_token_counts_match_reference_unigram_tokenizer(spark):
    pieces = load_pieces(MODEL_FILE)
    min_score = min(pieces.values())
    fallback = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram([*fallback, *pieces.items()], 0, byte_fallback=True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    texts = [
        *EDGE_CASE_TEXTS,
        "a  b▁c ",
        "é" * 300,
        *(doc["text"] for doc in given("documents")[:150]),
    ]
    df = make_df(spark, list(enumerate(texts)) * 2, "n int, text string")
    actual = collect_sorted(
        df.select("n", count_tokens(col("text"), pieces)["n_tokens"])
    )
    expected = [len(tokenizer.encode(f" {text}").ids) if text else 0 for text in texts]
    assert actual == sorted(list(enumerate(expected)) * 2)
    assert df.limit(0).select(count_tokens(col("text"), pieces)).isEmpty()


def test_corpus_token_total_is_close_to_sentencepiece(spark):
    token_counts = records(document_token_counts(spark, data_dir("sf0.001")))
    texts = [doc["text"] for doc in given("documents", "sf0.001")]
    reference_ids = sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE).encode(
        texts
    )
    assert len(token_counts) == len(texts)
    assert sum(row["n_tokens"] for row in token_counts) == pytest.approx(
        sum(map(len, reference_ids)), rel=0.03
    )
