"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009). Labelled pages are used to estimate the probability p that a token of a given
kind and name lies in the content region. A word scores p, and a tag scores the negated odds against
it, -(1 - p) / p. A paragraph break therefore has a negligible penalty, while a tag never seen
inside content acts as a boundary. A single linear scan finds the token span with the highest sum.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, make_valid_utf8

from cupel.llm.markup import Token, blocks, tokenise
from cupel.llm.tables import hash_uniform
from cupel.llm.words import apply_text_udf
from cupel.operators.frames import repartition_small_input
from cupel.sources.files import read_input

# Prior probability that a token lies in the content region, by word kind and by tag kind.
WORD_PRIORS = {
    "article": 0.99,
    "plain": 0.9,
    "link": 0.1,
    "outside": 0.02,
    "inset": 0.01,
    "furniture": 0.001,
}
TAG_PRIORS = {
    "article": 0.999,
    "inset": 0.999,
    "inline": 0.95,
    "block": 0.8,
    "link": 0.6,
    "container": 0.25,
    "furniture": 0.1,
    "landmark": 0.01,
}
# Strength of each prior, as a pseudo-count of labelled tokens.
PRIOR_TOKENS = 20

MAX_LABELLED_PAGES = 5_000

_COUNTS_SCHEMA = "is_word boolean, kind string, name string, inside long, seen long"


@dataclass(frozen=True)
class Weights:
    """Learned probabilities keyed by (is_word, kind, name). A name of None is the kind's fallback."""

    chances: Mapping[tuple[bool, str, str | None], float] = field(default_factory=dict)

    def chance(self, is_word: bool, kind: str, name: str | None = None) -> float:
        learned = self.chances.get((is_word, kind, name)) or self.chances.get(
            (is_word, kind, None)
        )
        return learned or (WORD_PRIORS if is_word else TAG_PRIORS)[kind]

    def score(self, token: Token) -> float:
        """Return a positive score proportional to word count for text, or a negative one for a tag."""
        probability = self.chance(token.text is not None, token.kind, token.name)
        return (
            (probability - 1) / probability
            if token.text is None
            else probability * len(token.text.split())
        )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int, float]:
    """Return (start, end, sum) of the maximum subarray. Ties go to the first and shortest."""
    best, start, running_sum = (0, 0, 0.0), 0, 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best[2]:
            best = start, index + 1, running_sum
    return best


def extract_page(page: str | None, weights: Weights) -> dict:
    """Extract the main content of a single page. See `extract_main_content` for the fields."""
    tokens = tokenise(page or "")
    start, end, score = find_max_subarray(map(weights.score, tokens))
    content_blocks = [
        block for block in blocks(tokens) if block.last >= start and block.first < end
    ]
    if not content_blocks:
        return {"text": "", "start": 0, "end": 0, "score": 0.0}
    text = "\n".join(block.text for block in content_blocks)
    span = {
        "start": tokens[content_blocks[0].first].start,
        "end": tokens[content_blocks[-1].last].end,
    }
    return {"text": text, **span, "score": score}


def extract_main_content(page: Column, weights: Weights = Weights()) -> Column:
    """Return a struct of the main `text`, its `start` and `end` code point offsets, and `score`.

    The text consists of the blocks that overlap the best span, one per line, with character
    references decoded and whitespace collapsed to single spaces. Ads and other boilerplate inside
    the span are excluded. Pages are never truncated, and malformed markup is tolerated. A null,
    empty or boilerplate-only page yields empty text and zeros. Ties go to the first span. The
    result depends only on the page, and no other column is affected.
    """

    def extract_batch(pages: pa.Array) -> dict:
        batch = pa.RecordBatch.from_pylist(
            [extract_page(p, weights) for p in pages.to_pylist()]
        )
        return dict(zip(batch.schema.names, batch.columns, strict=True))

    return apply_text_udf(
        page, "text string, start long, end long, score double", lambda: extract_batch
    )


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit weights on pages whose `html` is labelled with its main `text`, one block per line.

    Each page is counted twice, with and without its article landmarks, so the weights generalize
    to pages that have none. Rows with a null in either column are skipped, and duplicate rows are
    not deduplicated. Unseen features keep their priors, so an empty input yields the priors. Kinds
    and names come from fixed vocabularies, which bounds the model size.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        total_counts = Counter()
        for batch in batches:
            for page, text in zip(batch["html"], batch["text"], strict=True):
                for feature, num_tokens, is_content in _label_tokens(
                    page.as_py(), text.as_py()
                ):
                    total_counts[feature] += num_tokens
                    content_counts[feature] += num_tokens * is_content
        if rows := [
            (*feature, content_counts[feature], num_tokens)
            for feature, num_tokens in total_counts.items()
        ]:
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.record_batch(
                columns, ["is_word", "kind", "name", "inside", "seen"]
            )

    pages = labelled_pages.select(
        *(make_valid_utf8(name).alias(name) for name in ("html", "text"))
    )
    counts = pages.dropna().mapInArrow(count_features, _COUNTS_SCHEMA)
    totals = counts.rollup("is_word", "kind", "name").agg(
        F.sum("inside"), F.sum("seen")
    )
    rows = totals.filter(col("kind").isNotNull()).collect()
    probabilities: dict = {}
    # Hierarchical smoothing: shrink each kind towards its prior, then each name towards its kind.
    for is_word, kind, name, content_count, total_count in sorted(
        rows, key=lambda row: row[2] is not None
    ):
        prior = Weights(probabilities).chance(is_word, kind)
        probabilities[is_word, kind, name] = (content_count + PRIOR_TOKENS * prior) / (
            total_count + PRIOR_TOKENS
        )
    return Weights(probabilities)


def sample_self_labelled_pages(
    pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES, seed: int = 0
) -> DataFrame:
    """Return the `html` and article `text` of sampled pages with exactly one article element.

    The uniform sample of about `max_pages` pages is determined by hashing `page_id` and `url`.
    """

    def label_batch(html_batch: pa.Array) -> dict:
        return {
            "text": pa.array(
                map(_extract_article_text, html_batch.to_pylist()), pa.string()
            )
        }

    sampled = pages.filter(
        hash_uniform(seed, "page_id", "url") * pages.count() < max_pages
    )
    labels = apply_text_udf(col("html"), "text string", lambda: label_batch)
    return sampled.select("html", labels["text"].alias("text")).dropna()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using weights fitted on self-labelled pages.

    Each input row yields one output row, even with a null or duplicate id. Other columns are ignored.
    """
    pages = repartition_small_input(
        read_input(spark, data_dir, "pages", ["page_id", "url", "html"])
    )
    content = extract_main_content(
        col("html"), fit_weights(sample_self_labelled_pages(pages))
    )
    texts = pages.select("page_id", "url", content["text"].alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _extract_article_text(page: str | None) -> str | None:
    tokens = tokenise(page or "")
    tag_indices = [
        i for i, token in enumerate(tokens) if token[:2] == ("landmark", "article")
    ]
    if len(tag_indices) != 2:
        return None
    return (
        "\n".join(
            block.text for block in blocks(tokens[tag_indices[0] : tag_indices[1]])
        )
        or None
    )


def _label_tokens(
    page: str, text: str
) -> Iterator[tuple[tuple[bool, str, str], int, bool]]:
    """Yield each token's feature, its word count (1 for a tag), and whether it is content."""
    label_lines = {" ".join(line.split()) for line in text.split("\n")}
    for use_landmarks in (True, False):
        tokens = tokenise(page, use_landmarks)
        region = _find_labelled_region(tokens, label_lines)
        for index, token in enumerate(tokens):
            if token.text is None:
                yield (False, token.kind, token.name), 1, index in region
            else:
                is_content = index in region and not token.is_furniture
                yield (True, token.kind, token.name), len(
                    token.text.split()
                ), is_content


def _find_labelled_region(tokens: list[Token], label_lines: set[str]) -> range:
    """Return the token range from the first to the last labelled block, including enclosing tags."""
    text_blocks = list(blocks(tokens))
    start, end, _ = find_max_subarray(
        len(b.text) if b.text in label_lines else -len(b.text) for b in text_blocks
    )
    if start == end:
        return range(0)

    def is_content_tag(index: int) -> bool:
        is_tag = 0 <= index < len(tokens) and tokens[index].text is None
        return is_tag and tokens[index].kind in ("article", "block", "inline")

    first = text_blocks[start].first
    last = text_blocks[end - 1].last
    while is_content_tag(first - 1):
        first -= 1
    while is_content_tag(last + 1):
        last += 1
    return range(first, last + 1)
