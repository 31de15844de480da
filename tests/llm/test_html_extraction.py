"""Test main-text extraction against brute force, an HTML parser, and synthetic labelled pages."""

import random
import time
from html.parser import HTMLParser

import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cupel.llm.html_extraction import (
    Weights,
    find_max_subarray,
    extract_page,
    fit_weights,
    extract_main_content,
    page_texts,
    sample_self_labelled_pages,
)
from cupel.llm.markup import tokenise
from tests.llm.corpus import given, generate_text
from tests.support import data_dir, make_df, records, collect_sorted

PAGE_SCHEMA = "page_id bigint, url string, html string"
ONE = generate_text(1, 40)
TWO = generate_text(2, 25)
NOISE = generate_text(3, 200)
LINKS = "".join(f'<li><a href="/{n}">link {n}</a>' for n in range(8))

# Synthetic pages paired with their expected main text.
LAYOUTS = {
    "furniture all around": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div id=cookieNotice>{NOISE}"
        f"</div><article><header><h1>Title</h1></header><p>{ONE}<p>End.</article><aside>{NOISE}"
        f"</aside><section class='comments'><article><p>{NOISE}</article></section><footer>c",
        f"Title\n{ONE}\nEnd.",
    ),
    "furniture amid the article": (
        f"<main><p>{ONE}<p class='ad-slot'>{NOISE}<p>Mid <span class=ad>buy</span>dle"
        f"<form><input><button>Go</button></form><ul class=related>{LINKS}</ul><p>End.</main>",
        f"{ONE}\nMid dle\nEnd.",
    ),
    "nothing marked": (
        f"<div><ul>{LINKS}</ul></div><div><h2>Title</h2><p>{ONE}</p><div class=ad>{NOISE}</div>"
        f"<p>{TWO} <a href=x>a link</a></p></div><div><div>All rights reserved</div></div>",
        f"Title\n{ONE}\n{TWO} a link",
    ),
    "a short article beside longer unmarked text": (
        f"<div>{TWO}</div><article><p>Only four words here.</p></article><div>{ONE}</div>",
        "Only four words here.",
    ),
    "lists, tables and code": (
        "<body class='sidebar-left'><form><article class='post tag-ads'><h2 id=social>A</h2>"
        "<ul><li>b<li>c</ul><table><tr><td>d<td>e</table><pre>f\n <i class=comment># g</i></pre>"
        "<p hidden>no<div style='display: none'>no</div></article></form>",
        "A\nb\nc\nd\ne\nf # g",
    ),
    "references, inline tags and white space": (
        "<TITLE>no</TITLE><P title='a > b'> 1 &lt;b&gt; &amp;amp;\t<B>bo</B>ld&nbsp;&#x1F600;\n"
        f"2 < 3<!-- <p>no --><SCRIPT>'</p>no'</SCRIPT >&#{'0' * 5_000}33;<BR>next",
        "1 <b> &amp; bold 😀 2 < 3!\nnext",
    ),
    "furniture only": (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
    "no markup": (" just\n text ", "just text"),
    "an unclosed script": ("<p>kept<script>lost <p>too", "kept"),
}


class ArticleTextParser(HTMLParser):
    """Reference parser that extracts the text inside the `<article>` element."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.lines = False, [""]
        self.feed(html)
        self.text = "\n".join(
            filter(None, (" ".join(line.split()) for line in self.lines))
        )

    def handle_starttag(self, tag, attrs=None):
        self.inside ^= tag == "article"
        if tag not in ("a", "b", "i"):
            self.lines.append("")

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.lines[-1] += data if self.inside else ""


@pytest.fixture(scope="module")
def learned(spark):
    return fit_weights(
        sample_self_labelled_pages(
            spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
        )
    )


@for_all(st.lists(st.integers(-5, 5), max_size=30))
def test_max_subarray_prefers_earliest_then_shortest_on_ties(scores):
    subarrays = [
        (i, j, sum(scores[i:j]))
        for j in range(len(scores) + 1)
        for i in range(j, -1, -1)
    ]
    assert find_max_subarray(scores) == max(subarrays, key=lambda subarray: subarray[2])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(learned, layout):
    html, expected = LAYOUTS[layout]
    for weights in (learned, Weights()):
        assert extract_page(html, weights)["text"] == expected
        for token in tokenise(html):
            assert (
                weights.score(token) < 0
                if token.text is None
                else weights.score(token) >= 0
            )


def test_fitted_weights_handle_layout_where_default_weights_fail(spark):
    def make_labelled_page(n):
        # This layout uses <div> elements for paragraphs, followed by a list of teasers.
        lines = [
            generate_text(10 * n + k, random.Random(10 * n + k).randint(2, 40))
            for k in range(5)
        ]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return (
            f"{body}<dl><dt>{generate_text(-n, 9)}<dt>{generate_text(n + 999, 9)}</dl>",
            "\n".join(lines),
        )

    def count_correct(weights):
        held_out = map(make_labelled_page, range(100, 150))
        return sum(
            extract_page(html, weights)["text"] == expected
            for html, expected in held_out
        )

    training_rows = [
        *map(make_labelled_page, range(100)),
        (None, "x"),
        ("<p>x", None),
        ("<p>x", ""),
    ]
    assert (
        count_correct(
            fit_weights(make_df(spark, training_rows, "html string, text string"))
        )
        >= 48
    )
    assert count_correct(Weights()) == 0


@for_all(
    st.lists(
        st.sampled_from([*"<>/='\" &#;-!x", "<p", "<a ", "<nav>", "<main>", "</li"])
    )
)
def test_malformed_html_yields_normalized_non_empty_lines(fragments):
    text = extract_page("".join(fragments), Weights())["text"]
    assert all(
        line == " ".join(line.split()) != "" for line in text.split("\n") if text
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<a x='", "<!--", "<div><b>", "</i>", "<p>x", "&#1"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_page(piece * 50_000, Weights())
    assert time.process_time() - start_time < 5


def test_matches_reference_parser_on_sample_and_held_out_pages(spark, learned):
    expected = [
        (p["page_id"], p["url"], ArticleTextParser(p["html"]).text)
        for p in given("pages")
    ]
    assert collect_sorted(page_texts(spark, data_dir("sf0.01"))) == [
        (*row, len(row[2])) for row in expected
    ]
    for page in given("pages", "sf0.1"):
        assert (
            extract_page(page["html"], learned)["text"]
            == ArticleTextParser(page["html"]).text
        )


def test_handles_null_empty_duplicate_and_very_long_rows(spark, tmp_path):
    long_text = generate_text(4, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<p>{long_text}"),
        *[(None, "u", "<p>é😀")] * 2,
    ]
    pages_df = make_df(spark, rows, PAGE_SCHEMA).withColumns(
        {"text": lit(1), "n_chars": lit("x")}
    )
    for name, df in (("odd", pages_df), ("empty", pages_df.limit(0))):
        df.write.parquet(f"{tmp_path}/{name}/pages.parquet")
    assert collect_sorted(page_texts(spark, f"{tmp_path}/odd")) == [
        *[(None, "u", "é😀", 2)] * 2,
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", long_text, len(long_text)),
    ]
    assert page_texts(spark, f"{tmp_path}/empty").isEmpty()


def test_returns_html_offsets_of_first_span_on_ties(spark):
    html = "<nav>😀</nav><article>a <i>b</i></article><article>c <i>d</i></article>"
    (row,) = records(
        spark.range(1).select(extract_main_content(lit(html)).alias("found"))
    )
    assert html[row["found"]["start"] : row["found"]["end"]] == "a <i>b"
