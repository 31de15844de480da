"""Test benchmark decontamination against a brute-force comparison of all document-item pairs."""

import random
import re

from pyspark.sql.functions import lit

from cupel.llm import tables
from cupel.llm.decontamination import (
    find_candidate_pairs,
    contaminated_documents,
    drop_contaminated,
    find_contamination,
    find_matching_shingles,
    build_item_index,
    compute_signatures,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    given,
    generate_text,
)
from tests.support import data_dir, make_df, records, collect_sorted

ITEMS = "item_id bigint, text string"
TEXTS = "doc_id bigint, text string"


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_contamination(docs, items):
    """Match long items by shingle containment and short items by substring search."""
    shingled_docs, shingled_items = (
        [
            (key, f" {' '.join(words)} ", shingles(words))
            for key, text in rows
            if (words := split_words(text))
        ]
        for rows in (docs, items)
    )
    scored_pairs = {
        (
            doc_id,
            item_id,
            (
                len(doc_shingles & item_shingles) / len(item_shingles)
                if item_shingles
                else float(item in text)
            ),
        )
        for doc_id, text, doc_shingles in shingled_docs
        for item_id, item, item_shingles in shingled_items
        if doc_id is not None
    }
    return sorted(pair for pair in scored_pairs if pair[2] >= 0.8)


def test_detects_contamination_across_item_and_document_sizes(spark, monkeypatch):
    items = [
        (n, generate_text(n, num_words))
        for n, num_words in enumerate([2, 5, 6, 9, 14, 30, 54, 1, 3, 4, 300])
    ]
    docs = [(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    for _, item in items:
        for padding in (0, 40, 5_000):
            truncated = item.rsplit(" ", len(item.split()) // 6)[0]
            for variant in (
                item.upper().replace(" ", ",\n"),
                truncated,
                replace_random_words(item, padding, 1),
                item[: len(item) // 2],
            ):
                docs.append(
                    (
                        len(docs),
                        f"{generate_text(len(docs) + 50, padding)} {variant} {generate_text(-len(docs), padding)}",
                    )
                )
    docs += [docs[-4], (None, items[5][1])]
    items += [items[5], (20, None), (21, ""), (22, "?!")]
    docs_df = make_df(spark, docs, "doc_id bigint, text string").withColumns(
        {"hash": lit(1), "item": lit(1)}
    )
    expected = brute_force_contamination(docs, items)
    assert len(expected) > 35 and any(containment < 1 for *_, containment in expected)
    assert (
        collect_sorted(find_contamination(docs_df, make_df(spark, items, ITEMS)))
        == expected
    )

    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    clean_df = drop_contaminated(docs_df, make_df(spark, items, ITEMS))
    assert clean_df.columns == docs_df.columns
    assert clean_df.count() == sum(
        doc_id not in {row[0] for row in expected} for doc_id, _ in docs
    )


def test_compact_signatures_have_high_recall_and_exact_mode_has_full_recall(spark):
    rng = random.Random(0)
    items = [(n, generate_text(n, rng.randrange(14, 200))) for n in range(600)]

    def perturb_item(n, item):
        if n % 3:
            return replace_random_words(item, n, (len(item.split()) - 4) // 25)
        return " x ".join(
            " ".join(shingle) for shingle in sorted(shingles(item.split()))
        )

    docs = [
        (n, f"{generate_text(n + 999, n % 50)} {perturb_item(n, item)} end")
        for n, item in items
    ]
    docs_df = make_df(spark, docs, TEXTS)
    benchmark_df = make_df(spark, items, ITEMS)
    expected = brute_force_contamination(docs, items)
    actual = collect_sorted(find_contamination(docs_df, benchmark_df))
    assert len(expected) == len(items)
    assert set(actual) <= set(expected) and len(actual) >= 0.99 * len(expected)
    assert (
        collect_sorted(find_contamination(docs_df, benchmark_df, exact=True))
        == expected
    )
    signatures_df = (
        compute_signatures(docs_df, build_item_index(benchmark_df))
        .select("doc_id", "hash")
        .distinct()
    )
    assert signatures_df.count() < 0.26 * sum(len(text.split()) for _, text in docs)


def test_no_false_candidates_with_shared_prefix_and_document_containing_all_items(
    spark,
):
    prefix = generate_text(5_000, 15)
    items = [(n, f"{prefix} {generate_text(n, 10 + n % 20)}") for n in range(800)]
    docs = [(n, f"{prefix} then {generate_text(n + 999, 30)}") for n in range(1_000)]
    docs.append((1_000, " ".join(text for _, text in items)))
    docs_df = make_df(spark, docs, TEXTS)
    benchmark_df = make_df(spark, items, ITEMS)
    index = build_item_index(benchmark_df)
    assert find_candidate_pairs(
        find_matching_shingles(docs_df, index), index
    ).count() == len(items)
    assert collect_sorted(find_contamination(docs_df, benchmark_df)) == [
        (1_000, n, 1.0) for n, _ in items
    ]


def test_matches_brute_force_on_sample_documents(spark):
    docs = [(doc["doc_id"], doc["text"]) for doc in given("documents")]
    expected = brute_force_contamination(
        docs, [tuple(item.values()) for item in given("benchmark")]
    )
    rows = records(contaminated_documents(spark, data_dir("sf0.01")))
    assert expected and len(rows) == len(docs)
    assert {row["doc_id"] for row in rows if row["contaminated"]} == {
        pair[0] for pair in expected
    }


def test_handles_empty_tables(spark):
    docs_df = make_df(spark, [(1, "a b", None, None)], DOCUMENT_SCHEMA)
    benchmark_df = make_df(spark, [(1, "a b")], ITEMS)
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df.limit(0))) == [
        (1, "a b", None, None)
    ]
