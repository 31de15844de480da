"""Language identification by word frequencies, backing off to character n-grams.

A word seen in training for any language is scored by its log frequency in each language. An
out-of-vocabulary word is scored by its known character n-grams, backing off to shorter n-grams
until one is known. A text's score for a language is the sum over all its words. The method follows
Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from cupel.errors import SettingError
from cupel.llm.tables import broadcast_if_small, in_fold
from cupel.llm.words import (
    Words,
    rebatch_by_size,
    mixed,
    apply_text_udf,
    positions_within_segments,
    segment_sums,
    split_words,
)
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# A feature unseen in a language counts as this fraction of one occurrence in the largest language.
# All languages share this floor, so having little training text gives a language no advantage.
SMOOTHING_PSEUDOCOUNT = 0.2

_WORD_LEVEL = 0


@dataclass(frozen=True)
class _FeatureCounts:
    """Frequency table for words or n-grams of one length, with an entry per feature and language."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def score(
        self, features: np.ndarray, num_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language log frequencies relative to unseen features, and a known mask."""
        starts = np.searchsorted(self.features, features, "left")
        match_counts = np.searchsorted(self.features, features, "right") - starts
        entry_indices = np.repeat(starts, match_counts) + positions_within_segments(
            match_counts
        )
        scores = np.zeros((len(features), num_languages), np.float32)
        row_indices = np.repeat(np.arange(len(features)), match_counts)
        scores[row_indices, self.languages[entry_indices]] = self.gains[entry_indices]
        return scores, match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `languages` is sorted by descending training size to break ties."""

    languages: list[str]
    levels: dict[int, _FeatureCounts]

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang` and a `score` from 0 to 1, using every word of the text.

        Null texts, texts without letters, and all texts under a model with no languages get `und`
        and 0. A text with no known features gets the most common language and a score of one over
        the number of languages.
        """
        return apply_text_udf(text, "lang string, score double", lambda: self._predict)

    def _predict(self, texts: pa.Array) -> dict:
        tokens = split_words(texts)
        words = _extract_words(tokens.distinct)
        word_counts = tokens.totals(words.lengths)
        if not self.languages:
            return {"lang": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        token_scores = words.totals(self._word_scores(words))
        text_scores = np.stack(
            [tokens.totals(column) for column in token_scores.T], axis=1
        )
        # Words in a text are not independent, so divide by the square root of the word count.
        logits = text_scores / np.sqrt(np.maximum(word_counts, 1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        best_indices = np.where(
            word_counts > 0, text_scores.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return {"lang": labels, "score": np.where(word_counts > 0, confidence, 0.0)}

    def _word_scores(self, words: Words) -> np.ndarray:
        num_languages = len(self.languages)
        scores, is_known = self.levels[_WORD_LEVEL].score(
            words.hashes().view(np.int64), num_languages
        )
        unknown_indices = np.flatnonzero(~is_known)
        for length in range(MAX_NGRAM_LENGTH, 0, -1):
            ngrams, ngrams_per_word = _hash_char_ngrams(
                words.distinct.take(unknown_indices), length
            )
            ngram_scores, is_known = self.levels[length].score(ngrams, num_languages)
            hits = segment_sums(is_known, ngrams_per_word)
            scores[unknown_indices] = (
                segment_sums(ngram_scores, ngrams_per_word)
                / np.maximum(hits, 1)[:, None]
            )
            unknown_indices = unknown_indices[hits == 0]
        return scores


def fit_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 16_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns of `docs`, sampled by a hash of the text.

    Sampling bounds the size of the model, which is sent to every task. Each language contributes at
    most `max_rows` distinct, untruncated texts, and stops once it reaches its equal share of
    `max_bytes`. Rows with a null in either column are skipped, and duplicate texts count once.
    Other columns are ignored.
    """
    labelled = docs.select("lang", "text").dropna()
    labelled = labelled.withColumn("ticket", xxhash64(lit(seed), "text"))
    sample = _sample_training_texts(labelled, max_rows, max_bytes)
    texts = labelled.join(broadcast_if_small(sample), ["lang", "ticket"], "left_semi")
    distinct_texts = texts.select(
        "lang", make_valid_utf8("text").alias("text")
    ).distinct()
    partial_counts = distinct_texts.mapInArrow(
        _count_features, "lang string, level int, feature long, n long"
    )
    counts = (
        partial_counts.groupBy("lang", "level", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    release_materialized(sample)
    return _build_model(counts)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    fill: str | None = None,
) -> DataFrame:
    """Keep the rows whose language score is above `min_score`.

    The default requires the predicted language to outscore all others combined. Null texts and
    texts without letters are always dropped. Nulls in the column named by `fill` are replaced with
    the prediction. A model with no languages would reject every row, so it raises `SettingError` if
    any text contains a letter.
    """
    if not model.languages and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty():
        raise SettingError(
            "the model knows no language; fit it on documents that have a lang"
        )
    scored = docs.select(
        struct("*").alias("row"), model.predict(col("text")).alias("guess")
    )
    row = col("row")
    filled_row = row.withField(fill, coalesce(row[fill], "guess.lang")) if fill else row
    return (
        scored.filter(col("guess.score") > min_score)
        .select(filled_row.alias("row"))
        .select("row.*")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    docs = read_input(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = in_fold(5, 0)
    prediction = fit_language_model(docs.filter(~held_out)).predict(col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def _sample_training_texts(
    labelled: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return each sampled text's `lang` and hash (`ticket`), downsampling before the sort."""
    sizes = labelled.select(
        "lang", "ticket", octet_length("text").alias("bytes")
    ).distinct()
    sizes = materialize(sizes)
    totals = sizes.groupBy("lang").agg(
        count("*").alias("rows"), F.sum("bytes").alias("total")
    )
    totals = materialize(totals)
    bytes_per_lang = max_bytes / max(totals.count(), 1)
    # Oversample at twice the required rate, plus a few rows, to leave enough to reach the limits.
    rate = 2 * least(
        max_rows / col("rows"), bytes_per_lang / (col("total") + 1)
    ) + 50 / col("rows")
    candidates = sizes.join(broadcast_if_small(totals), "lang")
    candidates = candidates.filter(col("ticket") / 2.0**64 + 0.5 <= rate)
    window = Window.partitionBy("lang").orderBy("ticket")
    preceding_bytes = F.sum("bytes").over(window) - col("bytes")
    within_limits = (row_number().over(window) <= max_rows) & (
        preceding_bytes < bytes_per_lang
    )
    sample = materialize(
        candidates.withColumn("wanted", within_limits)
        .filter("wanted")
        .select("lang", "ticket")
    )
    release_materialized(sizes, totals)
    return sample


def _extract_words(tokens: pa.Array) -> Words:
    """Extract each token's lowercased words: a letter followed by any letters and marks."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"(^|[^\pL\pM])\PL*", " "
    )
    return split_words(normalized)


def _hash_char_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words' character n-grams and the n-gram count for each word.

    Except for unigrams, each word is padded with a space on both sides.
    """
    padding = " " if length > 1 else ""
    joined = "".join(f"{padding}{word}{padding}" for word in words.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64) + 2 * len(padding)
    ngrams_per_word = np.maximum(sizes - length + 1, 0)
    starts = np.repeat(
        np.cumsum(sizes) - sizes, ngrams_per_word
    ) + positions_within_segments(ngrams_per_word)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mixed(hashes + code_points[starts + offset])
    return hashes.view(np.int64), ngrams_per_word


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches):
        for lang in chunk["lang"].unique():
            tokens = split_words(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            words = _extract_words(tokens.distinct)
            word_counts = np.bincount(
                words.codes, tokens.counts()[words.owners], len(words.distinct)
            )
            levels = {_WORD_LEVEL: (words.hashes().view(np.int64), word_counts)}
            for length in range(1, MAX_NGRAM_LENGTH + 1):
                ngrams, ngrams_per_word = _hash_char_ngrams(words.distinct, length)
                features, codes = np.unique(ngrams, return_inverse=True)
                levels[length] = features, np.bincount(
                    codes, np.repeat(word_counts, ngrams_per_word)
                )
            for level, (features, n) in levels.items():
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(n)),
                        "level": np.full(len(n), level, np.int32),
                        "feature": features,
                        "n": n.astype(np.int64),
                    }
                )


def _build_model(counts: pa.Table) -> LanguageModel:
    word_totals = (
        counts.filter(pc.field("level") == _WORD_LEVEL)
        .group_by("lang")
        .aggregate([("n", "sum")])
    )
    languages = word_totals.sort_by([("n_sum", "descending"), ("lang", "ascending")])[
        "lang"
    ]
    levels = {}
    for level in range(MAX_NGRAM_LENGTH + 1):
        entries = counts.filter(pc.field("level") == level).sort_by("feature")
        lang_indices = pc.index_in(
            entries["lang"], languages.combine_chunks()
        ).to_numpy()
        n = entries["n"].to_numpy()
        totals = np.bincount(lang_indices, n, len(languages))
        log_ratios = np.log(
            n / totals[lang_indices] * totals.max(initial=1) / SMOOTHING_PSEUDOCOUNT
        )
        levels[level] = _FeatureCounts(
            entries["feature"].to_numpy(), lang_indices, log_ratios.astype(np.float32)
        )
    return LanguageModel(languages.to_pylist(), levels)
