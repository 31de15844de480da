"""Tests for token alignment against encoding full texts and intersecting token end offsets."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from cupel.llm import tokenizing
from cupel.llm.token_alignment import (
    DEFAULT_A,
    DEFAULT_B,
    align_tokens,
    alignment_report,
    document_alignments,
    find_shared_boundaries,
)
from cupel.llm.tokenizing import (
    JointEncoder,
    Tokens,
    Vocabulary,
    load_byte_level_bpe,
    load_sentencepiece,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, given
from tests.support import data_dir, make_df, collect_sorted

TEXT_SCHEMA = "doc_id bigint, text string"
AWKWARD = [
    "a <|endoftext|> b <s></s><unk> <0x41>",
    "the piece marker ▁ cannot be spelled",
    "  two   spaces \n\n and a tab\t ",
    "don't \u00a0 \u00a0 x \u3000y \u2003 z\x00\x1f \x85",
    "привет мир, 你好 世界 \ufffd é",
    " ",
]
TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\u00a0\u3000▁'.1é€я😀", " ", "  ", "the", "'s", "<s>"]
)


class ReferenceTokenizers:
    """Reference implementation that calls both tokenizer libraries directly on full texts."""

    def __init__(self, folder):
        self.vocabularies = load_byte_level_bpe(folder / DEFAULT_A), load_sentencepiece(
            folder / DEFAULT_B
        )
        self.token_bytes = [v.token_bytes.to_pylist() for v in self.vocabularies]
        self.a = Tokenizer.from_file(str(folder / DEFAULT_A))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=str(folder / DEFAULT_B))

    def ids(self, text):
        if not text:
            return [[], []]
        encodings = [
            self.a.encode(" " + text, add_special_tokens=False).ids,
            self.b.encode(text),
        ]
        decoded = {
            b"".join(t[i] for i in ids) for t, ids in zip(self.token_bytes, encodings)
        }
        return encodings if decoded == {f" {text}".encode()} else [[], []]

    def groups(self, text):
        a, b = encodings = self.ids(text)
        a_index, b_index = (
            {
                end: n
                for n, end in enumerate(accumulate((len(t[i]) for i in ids), initial=0))
            }
            for t, ids in zip(self.token_bytes, encodings)
        )
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        return [
            (a[a_index[x] : a_index[y]], b[b_index[x] : b_index[y]]) for x, y in spans
        ]

    def report(self, docs):
        doc_groups = [(doc_id, self.groups(text)) for doc_id, text in docs]
        counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
        max_counts = {
            b: n for (_, b), n in sorted(counts.items(), key=lambda item: item[1])
        }
        for doc_id, groups in doc_groups:
            links = [(a[-1], b[-1]) for a, b in groups]
            serialized = ";".join(
                "|".join(",".join(map(str, ids)) for ids in g) for g in groups
            )
            yield (
                doc_id,
                sum(len(a) for a, _ in groups),
                sum(len(b) for _, b in groups),
                len(groups),
                len(links),
                sum(counts[link] == max_counts[link[1]] for link in links),
                sum(counts[link] for link in links),
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )


@pytest.fixture(scope="module")
def plain():
    return ReferenceTokenizers(Path(os.environ["TOKENIZER_DIR"]))


@pytest.fixture(scope="module")
def encoder(plain):
    return JointEncoder(plain.vocabularies)


@for_all(st.lists(st.lists(st.sampled_from("aaabbb=-"), max_size=80), max_size=5))
def test_shared_boundaries_equal_common_token_end_offsets(texts):
    # Each byte ends an A token, a B token, both or neither. A text's last byte ends both.
    markers = ["".join(text) + "=" if text else "" for text in texts]

    def make_tokens(end_markers):
        ends = np.array(
            [i + 1 for i, m in enumerate("".join(markers)) if m in end_markers],
            np.int64,
        )
        return Tokens(
            ends,
            ends,
            np.array([sum(m in end_markers for m in t) for t in markers], np.int64),
        )

    a, b = make_tokens("a="), make_tokens("b=")
    a_boundaries, b_boundaries = find_shared_boundaries(a, b)
    assert (
        list(a.ends[a_boundaries])
        == list(b.ends[b_boundaries])
        == list(make_tokens("=").ends)
    )


@settings(deadline=None, max_examples=300)
@for_all(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=12).map("".join) | st.none(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain, encoder, texts):
    for vocab_index, tokens in enumerate(encoder.encode(pa.array(texts, pa.string()))):
        expected = [plain.ids(text)[vocab_index] for text in texts]
        assert list(tokens.lengths) == [len(ids) for ids in expected]
        assert list(tokens.ids) == [token_id for ids in expected for token_id in ids]


def test_rank_based_bpe_matches_reference_tokenizer_for_common_characters(plain):
    assert tokenizing._count_rank_mergeable_ids(plain.a) == 50_256
    encode = plain.vocabularies[0].load()
    for c in map(chr, range(0x500)):
        text = f" a{c}b 1{c}2 .{c}. {c}{c} {c} "
        assert encode(text) == plain.a.encode(text, add_special_tokens=False).ids
    lowercase_tokenizer = Tokenizer.from_str(plain.a.to_str())
    lowercase_tokenizer.normalizer = Lowercase()
    assert not tokenizing._count_rank_mergeable_ids(lowercase_tokenizer)


def test_token_bytes_match_library_decoding(plain):
    decoded = plain.a.decode_batch(
        [[n] for n in range(len(plain.token_bytes[0]))], False
    )
    assert [entry.decode(errors="replace") for entry in plain.token_bytes[0]] == decoded
    assert plain.ids("tab\t and 😀")[1] and not plain.ids(AWKWARD[1])[1]


def test_multi_word_tokens_are_preserved_and_full_cache_does_not_affect_output(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 0)
    fake_vocab = {" a": [0], " b": [1], " a b": [2]}
    encoder = JointEncoder(
        [Vocabulary(pa.array(list(fake_vocab), pa.binary()), lambda: fake_vocab.get)]
    )
    for _ in range(2):
        assert list(encoder.encode(pa.array(["a b", "b"]))[0].ids) == [2, 1]


def test_aligned_token_groups_match_reference(spark, plain):
    texts = [None, *AWKWARD]
    rows = collect_sorted(
        align_tokens(
            make_df(spark, list(enumerate(texts)), TEXT_SCHEMA), *plain.vocabularies
        )
    )
    for text, (_, a_ids, b_ids, a_ends, b_ends) in zip(texts, rows, strict=True):
        spans = zip(pairwise([0, *a_ends]), pairwise([0, *b_ends]))
        assert [(a_ids[slice(*a)], b_ids[slice(*b)]) for a, b in spans] == plain.groups(
            text
        )


def test_report_handles_edge_case_duplicate_and_very_long_rows(spark, plain):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *AWKWARD]),
        (8, AWKWARD[2]),
        (8, AWKWARD[2]),
        (None, "no id"),
    ]
    colliding_columns = {
        name: lit("x") for name in ("row", "links", "summary", "count")
    }
    docs_df = make_df(spark, docs, TEXT_SCHEMA).withColumns(colliding_columns)
    rows = collect_sorted(alignment_report(docs_df, *plain.vocabularies))
    assert Counter(rows) == Counter(plain.report(docs))
    assert (0, 0, 0, 0, 0, 0, 0, "") in rows
    assert alignment_report(docs_df.limit(0), *plain.vocabularies).isEmpty()


def test_report_matches_reference_on_sample_data(spark, plain):
    docs = [(doc["doc_id"], doc["text"]) for doc in given("documents")]
    assert collect_sorted(document_alignments(spark, data_dir("sf0.01"))) == sorted(
        plain.report(docs)
    )
