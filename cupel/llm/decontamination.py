"""Benchmark contamination detection using MinHash containment search, partitioned by item size.

A short item has very low Jaccard similarity to a long document, so a document-level MinHash would
rarely match it. Items are therefore partitioned by size, and for each partition a document is split
into windows small enough that an item of that size fully covers some of them. The document's
signature is the MinHash of each window. A window's MinHash matches an item with probability equal
to the window's containment in the item, so the match count estimates how much of the item the
document contains. Documents with enough matches are verified against the actual shingles.
Implemented entirely in Spark SQL.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cupel.errors import SettingError
from cupel.llm.tables import NARROW_ROW_BYTES, broadcast_if_small
from cupel.operators.frames import with_column_evaluated_once, repartition_small_input
from cupel.operators.skew import skew_aware_join
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized

# Size partitions: lower bound on the shingles a match must share -> window size in shingles.
WINDOW_SIZE_BY_WIDTH = {1: 1, 4: 2, 8: 4, 32: 8, 128: 16}
# Fraction of the expected signature matches required for a document to become a candidate.
MIN_SIGNATURE_MATCH_RATIO = 0.4
# A single match on a shingle shared by more items than this makes the document a candidate,
# without generating a pair for each item.
MAX_ITEMS_PER_SHINGLE = 8

_SEPARATORS = r"[^\p{L}\p{N}\p{M}]+"
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    exact: bool = False,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `containment` for each benchmark item found in a document.

    Containment is the fraction of the item's distinct shingles that occur anywhere in the document.
    Words are lowercased runs of letters and digits. An item with fewer than `shingle_words` words
    forms a single shingle and matches wherever those words appear consecutively.

    Every reported pair is verified exactly. An item whose shared shingles are contiguous is always
    found, and an edited item almost always. With `exact`, every document is verified, so there are
    no false negatives. Cost is linear in the text length and the number of items it contains.

    Null texts, texts without words and documents with a null id never match. Rows with the same id
    yield one result, with the highest containment. Columns other than the ids and `text` are
    ignored. The result is empty if either input is empty.
    """
    index = build_item_index(items, shingle_words, min_containment)
    texts = repartition_small_input(docs.select("doc_id", "text").dropna())
    intermediates = [index]
    if not exact:
        intermediates.append(
            candidates := materialize(
                _find_candidate_docs(compute_signatures(texts, index), index)
            )
        )
        texts = texts.join(broadcast_if_small(candidates), "doc_id", "left_semi")
    intermediates.append(matched_shingles := find_matching_shingles(texts, index))
    scores = _compute_containment(
        find_candidate_pairs(matched_shingles, index), matched_shingles, index
    )
    max_scores = scores.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )
    matches = materialize(max_scores.filter(col("containment") >= min_containment))
    release_materialized(*intermediates)
    return matches


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """Drop rows of `docs` whose `doc_id` matches any benchmark item, preserving all columns."""
    matches = find_contamination(docs, items, **settings)
    clean_docs = docs.join(
        broadcast_if_small(matches).select("doc_id"), "doc_id", "left_anti"
    )
    return clean_docs.to(docs.schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and maximum containment."""
    docs = read_input(spark, data_dir, "documents", ["doc_id", "text"])
    matches = find_contamination(docs, read_input(spark, data_dir, "benchmark"))
    per_document = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return docs.join(per_document, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def build_item_index(
    items: DataFrame, shingle_words: int = 5, min_containment: float = 0.8
) -> DataFrame:
    """Materialize one row per `item` and `shingle`, with its partition's `width` and `window`.

    A match must share `needed` of the item's `size` shingles. `holders` is the number of items
    containing the shingle. `is_rarest` marks the prefix filter: every match shares at least one of
    these shingles, because the rest are too few to reach `needed`.
    """
    if not 0 < min_containment <= 1 or shingle_words < 1:
        raise SettingError(
            "min_containment must lie above 0 and up to 1, and shingles need a word"
        )
    tokenized = _with_words(items.select("item_id", "text").distinct())
    tokenized = tokenized.withColumn(
        "width", least(F.size("words"), lit(shingle_words))
    )

    def to_shingle_struct(words: Column) -> Column:
        return struct(
            _join_words(words).alias("shingle"), xxhash64(words).alias("hash")
        )

    item_shingles = _shingles(col("width"), to_shingle_struct).alias("own")
    shingled_items = materialize(
        tokenized.select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            "width",
            item_shingles,
        )
    )
    entries = shingled_items.select(
        "item", "item_id", "width", inline("own")
    ).distinct()
    shingle_counts = entries.groupBy("shingle").agg(count("*").alias("holders"))
    shingles = materialize(
        shingle_counts.withColumn("shingle_id", monotonically_increasing_id())
    )

    by_item = Window.partitionBy("item")
    size = col("size")
    needed = col("needed")
    rounded_overlap = F.round(size * min_containment).cast("long")
    window_sizes = (
        when(needed >= min_overlap, window)
        for min_overlap, window in WINDOW_SIZE_BY_WIDTH.items()
    )
    rarity_rank = row_number().over(by_item.orderBy("holders", "shingle"))
    index = materialize(
        entries.join(shingles, "shingle")
        .withColumn("size", count("*").over(by_item))
        .withColumn(
            "needed",
            rounded_overlap + (rounded_overlap / size < min_containment).cast("int"),
        )
        .withColumns(
            {
                "window": greatest(*window_sizes),
                "is_rarest": rarity_rank <= size - needed + 1,
            }
        )
    )
    release_materialized(shingled_items, shingles)
    return index


def compute_signatures(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Compute the minimum `hash` of every `window`, per `doc_id` and size partition of the index."""
    # Safe to collect: one row per (width, window) pair, and each has only a few distinct values.
    partitions = index.select("width", "window").distinct().collect() or [(1, 1)]
    hashed = _with_words(texts)
    for width in {width for width, _ in partitions}:
        hashed = with_column_evaluated_once(
            hashed, f"hashes_{width}", _shingles(lit(width), xxhash64)
        )

    def build_signature(width: int, window: int) -> Column:
        hashes = col(f"hashes_{width}")
        starts = sequence(lit(1), greatest(F.size(hashes), lit(1)), lit(window))
        window_minima = transform(
            starts, lambda start: array_min(F.slice(hashes, start, window))
        )
        minima = window_minima if window > 1 else hashes
        return struct(lit(window).alias("window"), minima.alias("minima"))

    signature_array = array(
        *(build_signature(*partition) for partition in sorted(partitions))
    )
    signatures = hashed.select("doc_id", inline(signature_array))
    return signatures.select("doc_id", "window", explode("minima").alias("hash"))


def find_matching_shingles(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Shingle each text once and materialize the `shingle_id` of each exact match in the index."""
    widths = sorted(
        width for (width,) in index.select("width").distinct().collect()
    ) or [1]
    shingle_array = concat(*(_shingles(lit(width), _join_words) for width in widths))
    tokenized = _with_words(texts.withColumn("text_hash", xxhash64("text")))
    shingles = tokenized.select(
        *_TEXT_KEY_COLUMNS, explode(shingle_array).alias("shingle")
    )
    shingle_lookup = index.select("shingle", "shingle_id").distinct()
    row_bytes = NARROW_ROW_BYTES + 2 * octet_length("shingle")
    matched_shingles = _looked_up(shingles, shingle_lookup, ["shingle"], row_bytes)
    return materialize(
        matched_shingles.select(*_TEXT_KEY_COLUMNS, "shingle_id").distinct()
    )


def find_candidate_pairs(matched_shingles: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each text with every `item` that has one of its rarest shingles in that text."""
    rarest_shingles = broadcast_if_small(
        index.filter("is_rarest").select("shingle_id", "item")
    )
    return (
        matched_shingles.join(rarest_shingles, "shingle_id")
        .select(*_TEXT_KEY_COLUMNS, "item")
        .distinct()
    )


def _find_candidate_docs(signatures: DataFrame, index: DataFrame) -> DataFrame:
    is_selective = col("holders") <= MAX_ITEMS_PER_SHINGLE
    min_hits = floor(MIN_SIGNATURE_MATCH_RATIO * col("needed") / col("window"))
    hash_lookup = index.select(
        "window",
        "hash",
        when(is_selective, col("item")).alias("item"),
        when(is_selective, min_hits).otherwise(1).alias("demanded"),
    )
    hits = _looked_up(signatures, hash_lookup.distinct(), ["window", "hash"])
    hit_counts = hits.groupBy("doc_id", "item", "demanded").count()
    return (
        hit_counts.filter(col("count") >= col("demanded")).select("doc_id").distinct()
    )


def _compute_containment(
    pairs: DataFrame, matched_shingles: DataFrame, index: DataFrame
) -> DataFrame:
    item_shingles = broadcast_if_small(
        index.select("item", "item_id", "size", "shingle_id")
    )
    overlap = pairs.join(item_shingles, "item").join(
        matched_shingles, [*_TEXT_KEY_COLUMNS, "shingle_id"], "left_semi"
    )
    containment = (count("*") / col("size")).alias("containment")
    return overlap.groupBy(*_TEXT_KEY_COLUMNS, "item", "item_id", "size").agg(
        containment
    )


def _looked_up(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Iterable[str],
    row_bytes: Column | int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join a lookup with few rows per key, broadcasting only its hot keys if it is too large."""
    maybe_broadcast = broadcast_if_small(lookup, row_bytes)
    if maybe_broadcast is not lookup:
        return df.join(maybe_broadcast, list(join_keys))
    return skew_aware_join(materialize(df), lookup, list(join_keys), "inner")


def _with_words(df: DataFrame) -> DataFrame:
    """Tokenize `text` into a `words` column and drop rows with no words."""
    tokens = split(lower(make_valid_utf8("text")), _SEPARATORS)
    return with_column_evaluated_once(df, "words", array_remove(tokens, "")).filter(
        F.size("words") > 0
    )


def _shingles(width: Column, encode: Callable[[Column], Column]) -> Column:
    """Apply `encode` to each shingle of `width` words. A shorter text yields a single shingle."""
    starts = sequence(lit(1), greatest(F.size("words") - width + 1, lit(1)))
    return transform(starts, lambda start: encode(F.slice("words", start, width)))


def _join_words(words: Column) -> Column:
    return concat_ws(" ", words)
