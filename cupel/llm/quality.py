"""A quality classifier: a factorisation machine over words, text structure and metadata.

Every feature has a weight and a low-rank latent vector, and every pair of features adds the inner
product of their vectors to the log odds (Rendle, "Factorization machines", 2010). The sum over all
pairs equals half the difference between the square of the sum and the sum of the squares, so
scoring a text is linear in its number of features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    signum,
    size,
    struct,
    xxhash64,
)

from cupel.llm.tables import in_fold
from cupel.llm.words import (
    Words,
    chunk_ranges,
    rebatch_by_size,
    list_array,
    mixed,
    positions_within_segments,
    segment_sums,
    split_words,
    start_offsets,
)
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized

KEEP_THRESHOLD = 0.3

# The fraction of a text's words that match each pattern is used as a structural feature.
WORD_SHAPES = (
    r"^\p{Ll}+$",
    r"^\p{Lu}\p{Ll}*\pP?$",
    r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    r"^\PL+$",
    r"\pN",
    r"[.?!]$",
    r",$",
    r"[^\pL\pN]{2}",
    r"[\pS#&*%@|/\\]",
    r"^.{1,2}$",
    r".{16}",
)
BINS_PER_STATISTIC = 16
STRUCTURE_SLOTS = 1024

_BATCH_ROWS = 64
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class Features:
    """A sparse matrix: the concatenated `slots` and `values` of all rows, and each row's length."""

    slots: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        lengths = self.lengths[rows]
        indices = np.repeat(
            start_offsets(self.lengths)[rows], lengths
        ) + positions_within_segments(lengths)
        return Features(self.slots[indices], self.values[indices], lengths)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. `parameters` has one row per slot: the weight, then the latent vector."""

    parameters: np.ndarray
    bias: float
    metadata: tuple[str, ...] = ()

    def score(self) -> Column:
        """Return the predicted probability of label 1, from `text` and the metadata columns.

        Text is not truncated. Null text is treated as empty, and null metadata is a category of
        its own. Other columns are ignored, and duplicate rows get equal scores.
        """

        def score_batch(rows: pa.Array) -> pa.Array:
            chunks = [rows.slice(*span) for span in chunk_ranges(rows.field("text"))]
            num_slots = len(self.parameters)
            features = (
                extract_features(c.field("text"), c.field("tags"), num_slots)
                for c in chunks
            )
            return pa.array(
                np.concatenate([_sigmoid(self.log_odds(f)[0]) for f in features])
            )

        udf = arrow_udf(score_batch, "double").asNondeterministic()
        return udf(struct(*_build_input_columns(self.metadata)))

    def log_odds(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the weighted sum of its latent vectors."""
        terms = self.parameters[features.slots] * features.values[:, None]
        sums = segment_sums(terms, features.lengths)
        sum_of_squares = segment_sums(
            np.square(terms[:, 1:]).sum(axis=1), features.lengths
        )
        interactions = (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        return self.bias + sums[:, 0] + interactions, sums[:, 1:]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    word_slots: int = 2**17,
    rank: int = 4,
    epochs: int = 4,
    max_rows: int = 10_000,
    max_values: int = 5_000_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model of `labels.quality` (0 or 1) from `text` and the `metadata` columns of `docs`.

    The inputs are joined on `doc_id`. Training uses untruncated texts, sampled in order of hashed
    id, up to `max_rows` labels and `max_values` non-zero features in total. Null ids and labels are
    dropped, rows are deduplicated, and conflicting labels for an id are averaged. With no labels,
    every score is 0.5. Other columns are ignored.
    """
    num_slots = STRUCTURE_SLOTS + word_slots
    targets = labels.select("doc_id", "quality").dropna().distinct().groupBy("doc_id")
    targets = targets.agg(avg("quality").alias("label"))
    hashed_targets = targets.withColumn("ticket", xxhash64(lit(seed), "doc_id"))
    sampled_targets = broadcast(hashed_targets.orderBy("ticket").limit(max_rows))
    labelled_df = (
        docs.select("doc_id", *_build_input_columns(metadata))
        .join(sampled_targets, "doc_id")
        .drop("doc_id")
        .distinct()
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            chunk_features = extract_features(chunk["text"], chunk["tags"], num_slots)
            arrays = {
                n: list_array(getattr(chunk_features, n), chunk_features.lengths)
                for n in ("slots", "values")
            }
            yield pa.record_batch(
                {"ticket": chunk["ticket"], "label": chunk["label"], **arrays}
            )

    schema = "ticket long, label double, slots array<int>, values array<float>"
    features_df = materialize(labelled_df.mapInArrow(featurise, schema))
    sample = _limit_sample(features_df, max_rows, max_values)
    release_materialized(features_df)
    features = Features(
        pc.list_flatten(sample["slots"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
        pc.list_value_length(sample["slots"]).to_numpy(),
    )
    parameters, bias = train(
        features, sample["label"].to_numpy(), num_slots, rank, epochs, seed
    )
    return QualityModel(parameters, bias, tuple(metadata))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one fifth of the labels from training."""
    docs = read_input(spark, data_dir, "documents", ["doc_id", "text", "n_chars"])
    held_out = in_fold(5, 0)
    labels = read_input(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(docs, labels, metadata=["n_chars"])
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def extract_features(texts: pa.Array, tags: pa.Array, num_slots: int) -> Features:
    """Extract hashed word and metadata features, plus a one-hot bin for each text statistic.

    A word's value is the square root of its relative frequency, so all texts have the same norm.
    """
    words = split_words(texts)
    statistics = _compute_text_statistics(texts.fill_null(""), words)
    bins = np.minimum(statistics * BINS_PER_STATISTIC, BINS_PER_STATISTIC - 1).astype(
        np.int64
    )
    structure_slots = bins + np.arange(bins.shape[1]) * BINS_PER_STATISTIC
    hashed_words = (words.hashes() % np.uint64(num_slots - STRUCTURE_SLOTS)).astype(
        np.int64
    )
    tag_slots = pc.list_flatten(tags).to_numpy() % (num_slots - STRUCTURE_SLOTS)
    row_slot_keys, counts = np.unique(
        words.owners * num_slots + hashed_words[words.codes], return_counts=True
    )
    word_rows, word_slots = np.divmod(row_slot_keys, num_slots)
    rows = np.concatenate(
        [
            word_rows,
            np.repeat(np.arange(len(texts)), structure_slots.shape[1]),
            pc.list_parent_indices(tags).to_numpy(),
        ]
    )
    all_slots = [
        word_slots + STRUCTURE_SLOTS,
        structure_slots.ravel(),
        tag_slots + STRUCTURE_SLOTS,
    ]
    values = [
        np.sqrt(counts / words.lengths[word_rows]),
        np.ones(structure_slots.size + len(tag_slots)),
    ]
    order = np.argsort(rows, kind="stable")
    return Features(
        np.concatenate(all_slots)[order].astype(np.int32),
        np.concatenate(values)[order].astype(np.float32),
        np.bincount(rows, minlength=len(texts)),
    )


def train(
    features: Features,
    labels: np.ndarray,
    num_slots: int,
    rank: int,
    epochs: int,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Minimise the logistic loss with mini-batch AdaGrad, and return the parameters and bias."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros((num_slots, 1 + rank), np.float32)
    used_slots = np.unique(features.slots)
    parameters[used_slots, 1:] = rng.normal(0, 0.02, (len(used_slots), rank))
    model = QualityModel(
        parameters, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    )
    squared_gradients = np.full_like(parameters, 0.1)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for start in range(0, len(labels), _BATCH_ROWS):
            rows = order[start : start + _BATCH_ROWS]
            batch = features.take(rows)
            log_odds, latent_sums = model.log_odds(batch)
            errors = (
                np.repeat(_sigmoid(log_odds) - labels[rows], batch.lengths)
                * batch.values
            )
            latent_terms = parameters[batch.slots, 1:] * batch.values[:, None]
            other_terms = np.repeat(latent_sums, batch.lengths, axis=0) - latent_terms
            batch_slots, inverse_idx = np.unique(batch.slots, return_inverse=True)
            columns = [
                np.bincount(inverse_idx, errors * factor)
                for factor in (1, *other_terms.T)
            ]
            gradient = (
                np.stack(columns, axis=1) + _WEIGHT_DECAY * parameters[batch_slots]
            )
            squared_gradients[batch_slots] += np.square(gradient)
            parameters[batch_slots] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_gradients[batch_slots])
            )
    return parameters, model.bias


def _build_input_columns(metadata: Sequence[str]) -> list[Column]:
    """Build the text column and an array of metadata hashes. Numbers are binned on a log2 scale."""
    tags = []
    for name in metadata:
        number = col(name).cast("string").try_cast("double")
        log_bin = signum(number) * floor(log2(1 + F.abs(number)))
        value = coalesce(log_bin.cast("string"), col(name).cast("string"))
        tags.append(xxhash64(lit(name), value))
    text = make_valid_utf8("text").alias("text")
    return [text, array(*tags).cast("array<bigint>").alias("tags")]


def _limit_sample(features_df: DataFrame, max_rows: int, max_values: int) -> pa.Table:
    """Collect the first rows by sampling key (`ticket`), up to `max_rows` and `max_values`."""
    keyed_df = features_df.withColumn("tie", xxhash64("slots", "values"))
    sizes = keyed_df.select("ticket", "tie", size("slots").alias("size"))
    sizes = sizes.orderBy("ticket", "tie").limit(max_rows).toArrow()
    num_rows = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_values, "right")
    )
    if not num_rows:
        return keyed_df.limit(0).toArrow()
    cutoff = [
        lit(sizes[name][num_rows - 1].as_py()).cast("long")
        for name in ("ticket", "tie")
    ]
    sample = keyed_df.filter(struct("ticket", "tie") <= struct(*cutoff)).toArrow()
    return sample.sort_by([("ticket", "ascending"), ("tie", "ascending")])


def _compute_text_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row of structural statistics per text, each scaled from 0 to about 1."""
    num_words = np.maximum(words.lengths, 1)
    shape_masks = (
        pc.match_substring_regex(words.distinct, shape) for shape in WORD_SHAPES
    )
    shape_ratios = [
        words.totals(mask.to_numpy(zero_copy_only=False)) / num_words
        for mask in shape_masks
    ]
    num_chars = words.totals(pc.utf8_length(words.distinct).to_numpy())
    lines = Words.of(pc.split_pattern(texts, "\n"))
    codes = words.codes.astype(np.uint64)
    trigram_hashes = mixed(mixed(mixed(codes) + np.roll(codes, 1)) + np.roll(codes, 2))
    is_trigram = positions_within_segments(words.lengths) >= 2
    return np.stack(
        [
            *np.sqrt(shape_ratios),
            np.log2(1 + words.lengths) / 16,
            num_chars / num_words / 16,
            np.log2(1 + words.lengths / np.maximum(lines.lengths, 1)) / 12,
            _duplicate_ratio(words.owners, mixed(codes), len(texts)),
            _duplicate_ratio(
                words.owners[is_trigram], trigram_hashes[is_trigram], len(texts)
            ),
            _duplicate_ratio(
                lines.owners, mixed(lines.codes.astype(np.uint64)), len(texts)
            ),
        ],
        axis=1,
    )


def _duplicate_ratio(
    text_idx: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item in that text."""
    keys = np.sort(text_idx << 40 | (hashes >> 24).astype(np.int64))
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=num_texts
    )
    return duplicate_counts / np.maximum(np.bincount(text_idx, minlength=num_texts), 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds.astype(np.float64) / 2)) / 2
