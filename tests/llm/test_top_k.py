"""Tests for bit-sliced top-k search, validated against brute-force inner products."""

import math
import random

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings as tries
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from cupel.jobs import get_reference_sql
from cupel.llm import bit_slices
from cupel.llm.top_k import build_index, nearest_embeddings, quantise, search
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    run_duckdb_sql,
    collect_sorted,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


@tries(deadline=None, max_examples=60)
@for_all(
    st.integers(1, 150),
    st.integers(0, 14),
    st.sampled_from([1, 4, 1000, 2**24]),
    st.integers(1, 12),
)
def test_weighted_sums_and_top_k_rows_are_exact(num_rows, num_dims, max_abs, k):
    rng = np.random.default_rng(num_rows)
    values, weights = (
        rng.integers(-max_abs, max_abs + 1, (n, num_dims)) for n in (num_rows, 3)
    )
    slices = bit_slices.slice_rows(values, bit_slices.signed_bit_width(max_abs))
    sums = bit_slices.weighted_sums(
        slices, weights, bit_slices.signed_bit_width(max_abs**2 * num_dims)
    )
    query_idx, row_idx = bit_slices.top_k_rows(sums, num_rows, k)
    scores = weights @ values.T
    assert (
        bit_slices.read_values(sums, query_idx, row_idx) == scores[query_idx, row_idx]
    ).all()
    assert (
        row_idx.reshape(3, -1) == np.sort(np.argsort(-scores, kind="stable")[:, :k])
    ).all()


def test_nearest_embeddings_matches_reference_sql(spark):
    expected = run_duckdb_sql(get_reference_sql(nearest_embeddings), data_dir("sf0.1"))
    assert_same_rows(nearest_embeddings(spark, data_dir("sf0.1")), expected)


def test_multi_block_search_handles_ties_and_edge_case_vectors(spark):
    rng = random.Random(4)
    valid = {n: [rng.randrange(-2, 3) / 4 for _ in range(4)] for n in range(-20, 130)}
    valid |= {200: [], 201: [0.5], 202: [0.25] * 9, 203: [1000.0, -0.0001, 0, 0]}
    invalid = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [1.0]),
    ]
    df = make_df(spark, [*valid.items(), (5, valid[5]), *invalid], EMBEDDING_SCHEMA)
    vectors = quantise(df.withColumns({"vector": lit(1), "score": lit(1)}))
    quantised = {
        n: [math.floor(1024 * x) for x in vector] for n, vector in valid.items()
    }
    expected = []
    for query_id, query_vector in sorted(quantised.items()):
        scores = [
            (-sum(a * b for a, b in zip(query_vector, v)), n)
            for n, v in quantised.items()
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:7], 1)
        ]
    assert (
        collect_sorted(
            search(build_index(vectors, block_rows=40), vectors, 7, block_queries=50)
        )
        == expected
    )


def test_search_handles_small_inputs_and_raises_on_score_overflow(spark):
    def run_search(rows):
        vectors = quantise(make_df(spark, rows, EMBEDDING_SCHEMA))
        return collect_sorted(search(build_index(vectors), vectors, 10))

    assert run_search([]) == run_search([(1, [1.0])]) == []
    assert run_search([(1, [1.0]), (2, [-1.0])]) == [
        (1, 1, 2, -(2**20)),
        (2, 1, 1, -(2**20)),
    ]
    with pytest.raises(PySparkException, match="64 bits"):
        run_search([(1, [1e12]), (2, [1e12])])
