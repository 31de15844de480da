"""Group spelling variants by mapping rare words to much more frequent ones at edit distance 1."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from cupel.errors import SettingError
from cupel.llm.gram_index import find_one_edit_pairs
from cupel.operators.frames import symmetrize_pairs
from cupel.operators.graph import resolve_link_chains
from cupel.sources.scratch import materialize, release_materialized

MIN_WORD_LENGTH = 7

# Word characters: A-Z in both cases, plus the upper range of Latin-1.
_LETTER = r"[A-Za-zÀ-ÿ]"


def word_occurrences(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return `doc_id` and `word` for each run of at least `min_length` letters, lowercasing A-Z.

    Null texts produce no rows. Other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{_LETTER}{{{min_length},}}"), 0)
    raw_word = col("run")
    is_ascii = length(raw_word) == octet_length(raw_word)
    word = when(is_ascii, lower(raw_word)).otherwise(
        translate(raw_word, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    *,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    min_ratio: float = 10,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per `word` with at least `min_length` code points and a count `n` of at least
    `min_count`. `n_near` is the number of words at edit distance 1. The most frequent of these
    (ties broken by code point order) becomes the word's `form` if its count `form_n` is at least
    `min_ratio` times `n`; otherwise both are null. `root` is the end of the chain of forms, or the
    word itself if it has no form.

    Null words are skipped, duplicate rows are all counted, there is no maximum word length, and
    other columns are ignored. Empty input produces empty output.
    """
    if min_ratio <= 1:
        raise SettingError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    word_counts = (
        occurrences.filter(length("word") >= min_length).groupBy("word").count()
    )
    words = materialize(word_counts.filter(col("count") >= min_count).toDF("word", "n"))
    pairs = find_one_edit_pairs(words)
    neighbours = symmetrize_pairs(pairs, "word", "other").join(
        words.toDF("other", "other_n"), "other"
    )
    sort_key = struct(-col("other_n"), "other", "other_n")
    neighbour_stats = neighbours.groupBy("word").agg(
        count("*").alias("n_near"), F.min(sort_key).alias("best")
    )
    has_form = col("best.other_n") >= col("n") * min_ratio
    word_forms = materialize(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            when(has_form, col("best.other")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(has_form, col("best.other_n")).alias("form_n"),
        )
    )
    release_materialized(words, pairs)
    links = word_forms.select("word", "form").dropna().toDF("node", "target")
    roots = resolve_link_chains(links).select(col("node").alias("word"), "end")
    return word_forms.join(roots, "word", "left").select(
        "word", "form", coalesce("end", "word").alias("root"), "n", "n_near", "form_n"
    )
