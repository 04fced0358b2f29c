"""Detect benchmark contamination with MinHash containment search, using only DataFrame functions.

A benchmark item is much shorter than a long document, so their Jaccard similarity is near 0 and LSH banding would miss
the pair. Instead, only the items are sketched, using their smallest shingle hashes, and every document shingle is
checked against the sketches. The fraction of a sketch found in a document estimates the item's containment.

Items are bucketed by size at powers of two. A bucket's sketch size is slightly larger than the number of shingles its
largest item may be missing at the threshold, so there are no false negatives. Candidates are then verified against
the actual shingles. An item shorter than the shingle width becomes a single shingle of its own length, and documents
are probed with every width that occurs among the items.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import evaluate_once, unique_column_name
from tierhouse.llm.frames import (
    broadcast_if_small,
    join_with_bloom_filter,
    materialize_compact,
)
from tierhouse.operators.joins import join_null_safe, with_group_measures

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The text hash distinguishes rows with a null or duplicate ID.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_EXTRA_SKETCH_HASHES = 2
# A shingle shared by more items than this is treated as part of a prompt template and ranked last for sketching.
# Otherwise, every document containing the template would join with all of those items.
_MAX_ITEMS_PER_SHINGLE = 4


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingle_count(words: Column, width: int) -> Column:
    return F.greatest(F.size(words) - (width - 1), F.lit(1))


def _build_shingles(*widths: int) -> Column:
    """Build lowercase word n-grams of `text` per width. A shorter text yields one shingle, or null without words."""

    def build_ngrams(words: Column, width: int) -> Column:
        starts = F.sequence(F.lit(1), _shingle_count(words, width))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        )

    def build_all_ngrams(words: Column) -> Column:
        return F.when(
            F.size(words) > 0,
            F.concat(*(build_ngrams(words, width) for width in widths)),
        )

    return evaluate_once(_words(), build_all_ngrams)


def _get_shingle_widths(items: DataFrame) -> list[int]:
    """Return the distinct widths, in words, of the items' shingles."""
    return sorted(
        width
        for (width,) in items.select(F.size(F.split(F.col("shingles")[0], " ")))
        .distinct()
        .collect()
    )


def _explode_shingle_hashes(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per document shingle, with its `hash` and `doc_size`, the shingle count at the largest width.

    Spark interprets lambdas, so only word hashing uses one; the word hashes are combined in generated code.
    A shingle truncated by the end of the text can duplicate a narrower one, but verification counts it only once.
    """
    doc_size, n_starts = (
        _shingle_count(F.col("words"), width) for width in (max(widths), min(widths))
    )
    tokenized = texts.select(*_DOCUMENT_KEY, _hash_words(_words()).alias("words"))
    exploded = tokenized.withColumn(
        "start", F.explode_outer(F.sequence(F.lit(0), n_starts - 1))
    )
    hashes = [
        F.xxhash64(
            *(F.get("words", F.col("start") + offset) for offset in range(width))
        )
        for width in widths
    ]
    shingle_hash = F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
    return exploded.select(
        *_DOCUMENT_KEY, doc_size.alias("doc_size"), shingle_hash.alias("hash")
    )


def shingle_items(benchmark: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each distinct item that has words, with its unique `shingles`, their count and the matches `needed`."""
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .filter(F.col("text").rlike(_WORD_PATTERN))
    )
    shingles = F.array_distinct(_build_shingles(width))
    items = items.select(
        F.xxhash64("item_id", "text").alias("item"),
        "item_id",
        shingles.alias("shingles"),
    )
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("shingles") * threshold, 9)), F.lit(1)
    )
    return items.withColumns({"item_size": F.size("shingles"), "needed": min_overlap})


def sketch_items(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per `hash` in an item's sketch, with the `min_hits` any document containing the item reaches."""
    bucket_upper_bound = F.pow(2, F.ceil(F.log2("item_size")))
    sketch_size = F.least(
        F.floor(bucket_upper_bound * (1 - threshold)) + _EXTRA_SKETCH_HASHES,
        "item_size",
    )
    shingles = items.select(
        "item", "item_size", "needed", F.explode("shingles").alias("shingle")
    )
    hashes = shingles.withColumn(
        "hash", F.xxhash64(_hash_words(F.split("shingle", " ")))
    ).drop("shingle")
    hashes = with_group_measures(
        hashes, ["hash"], common=F.count("*") > _MAX_ITEMS_PER_SHINGLE
    )
    ranked = hashes.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("item").orderBy("common", "hash")),
    )
    min_hits = sketch_size - (F.col("item_size") - F.col("needed"))
    return ranked.filter(F.col("rank") <= sketch_size).select(
        "hash", "item", "needed", min_hits.alias("min_hits")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Find all pairs of document and benchmark item (`item_id`, `text`) whose shingle containment reaches `threshold`.

    Returns `doc_id`, `text_hash`, `item_id` and the exact `containment`. Case and punctuation are ignored. An item
    shorter than a shingle matches any document, of any length, that contains its words consecutively. Null and
    empty texts never match, and duplicate rows in either table are counted once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    n_words = (
        benchmark.agg(F.sum(F.regexp_count("text", F.lit(_WORD_PATTERN)))).first()[0]
        or 0
    )
    items = materialize_compact(
        shingle_items(benchmark, shingle_words, threshold), n_words, "items"
    )
    sketches = materialize_compact(sketch_items(items, threshold), n_words, "sketches")
    widths = _get_shingle_widths(items) or [shingle_words]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    hits = join_with_bloom_filter(
        _explode_shingle_hashes(texts, widths), sketches, "hash"
    ).filter("doc_size >= needed")
    hits = hits.groupBy(*_DOCUMENT_KEY, "item", "min_hits").count()
    candidates = materialize_compact(
        hits.filter("count >= min_hits").select(*_DOCUMENT_KEY, "item"),
        docs.count(),
        "candidates",
    )

    doc_hash = F.xxhash64(*_DOCUMENT_KEY).alias("document")
    candidate_docs = join_with_bloom_filter(
        texts.select("*", doc_hash), candidates.select(doc_hash).distinct(), "document"
    )
    doc_shingles = candidate_docs.select(
        *_DOCUMENT_KEY, F.explode_outer(_build_shingles(*widths)).alias("shingle")
    )
    item_shingles = items.select(F.explode("shingles").alias("shingle")).distinct()
    shared = (
        join_with_bloom_filter(doc_shingles, item_shingles, "shingle")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set("shingle").alias("held"))
    )
    pairs = join_null_safe(candidates, shared, _DOCUMENT_KEY).join(
        broadcast_if_small(items), "item"
    )
    overlap = F.size(F.array_intersect("held", "shingles"))
    containment = (overlap / F.col("item_size")).alias("containment")
    matches = pairs.filter(overlap >= F.col("needed")).select(
        *_DOCUMENT_KEY, "item_id", containment
    )
    return materialize_compact(matches, candidates.count(), "leaks")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Add `contaminated`, the matched item count `n_items`, and the best match's `containment` and `item_id`.

    See `find_contamination`. Ties go to the smallest item ID; clean documents have null best-match columns. Long texts
    are not truncated. Existing columns with these four names are overwritten and duplicate rows are preserved. An
    empty benchmark flags nothing, and empty input produces empty output.
    """
    best_item_id = F.min(F.struct(-F.col("containment"), "item_id"))["item_id"].alias(
        "item_id"
    )
    summary = F.struct(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        best_item_id,
    )
    matches = (
        find_contamination(docs, benchmark, shingle_words, threshold)
        .groupBy(*_DOCUMENT_KEY)
        .agg(summary)
    )
    joined, (*key_cols, summary_col) = _join_on_document_key(docs, matches, "left")
    flags = {
        "contaminated": F.col(summary_col).isNotNull(),
        "n_items": F.coalesce(F.col(summary_col)["n_items"], F.lit(0)),
        "containment": F.col(summary_col)["containment"],
        "item_id": F.col(summary_col)["item_id"],
    }
    return joined.withColumns(flags).drop(*key_cols, summary_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows matched by `find_contamination` and return the rest unchanged."""
    matches = find_contamination(docs, benchmark, shingle_words, threshold).select(
        *_DOCUMENT_KEY
    )
    return _join_on_document_key(docs, matches, "left_anti")[0]


def _join_on_document_key(
    docs: DataFrame, matches: DataFrame, how: str
) -> tuple[DataFrame, list[str]]:
    """Join `matches` on its leading document key columns, renaming its columns to avoid collisions with `docs`."""
    aliases = [
        unique_column_name(f"_leak_{i}", docs) for i in range(len(matches.columns))
    ]
    join_condition = F.col("doc_id").eqNullSafe(F.col(aliases[0])) & (
        F.xxhash64("text") == F.col(aliases[1])
    )
    return (
        docs.join(broadcast_if_small(matches.toDF(*aliases)), join_condition, how),
        aliases,
    )
