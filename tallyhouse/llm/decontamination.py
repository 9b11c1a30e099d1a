"""Detect benchmark items in documents to keep evaluation data out of the training set.

An item is much smaller than a document that quotes it, so Jaccard similarity is a poor measure.
This module uses containment instead: the fraction of the item's shingles found in the document.
That is also the probability that any one of the item's MinHash values occurs in the document.

Items are bucketed by size, and each bucket's bottom-k MinHash sketches are longer than the number
of shingles allowed to be missing for its largest item. A document that contains an item must
therefore hit its sketch, regardless of document length, so there are no false negatives.
Candidates are then verified against the exact shingles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    ngram_starts,
    ngram_words,
    deduplicate_by_id,
    exclude_ids,
)
from tallyhouse.operators.lookup import Lookup

# Minimum hits required per sketch, so that a single common phrase does not produce a candidate.
_EXTRA_MINHASH_HITS = 3
# Shingles shared by more items than this, such as "which of the following is", are ranked last in
# sketches. Otherwise every document containing one would be paired with all of those items.
_COMMON_SHINGLE_ITEMS = 8

# Code points of scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3005}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = rf"[a-z[{_WORD_CHARS}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[{_WORD_CHARS}]"


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0).alias("words")


def _build_shingles(width: int) -> Column:
    """Return the distinct n-grams of `words` as strings, or null if there are none."""
    words = F.col("words")
    ngrams = F.transform(
        ngram_starts(words, width),
        lambda start: F.concat_ws(" ", *ngram_words(words, start, width)),
    )
    return F.array_distinct(ngrams)


def _build_minhash_sketches(
    items: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return one row per item and `minhash`, with the minimum hits a matching document needs."""

    def max_missing_shingles(size: Column) -> Column:
        return F.floor(size.cast("long") * (100 - min_percent) / 100).cast("int")

    def hash_shingle(shingle: Column) -> Column:
        return F.xxhash64(*ngram_words(F.split(shingle, " "), F.lit(0), width))

    size = F.col("size")
    hashes = items.select(
        "item_id",
        F.size("item_shingles").alias("size"),
        F.explode(F.transform("item_shingles", hash_shingle)).alias("minhash"),
    )
    common_hashes = Lookup.of(
        hashes.groupBy("minhash").count().where(F.col("count") > _COMMON_SHINGLE_ITEMS)
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        F.asc_nulls_first("count"), "minhash"
    )
    bucket_max_size = F.pow(F.lit(2), F.ceil(F.log2(size)))
    sketch_size = F.least(
        max_missing_shingles(bucket_max_size) + _EXTRA_MINHASH_HITS, size
    )
    return (
        common_hashes.attach(hashes, ["minhash"])
        .withColumn("slot", F.row_number().over(rank_window))
        .where(F.col("slot") <= sketch_size)
        .select(
            "item_id",
            "slot",
            "minhash",
            (size - max_missing_shingles(size)).alias("min_shingles"),
            (sketch_size - max_missing_shingles(size)).alias("min_hits"),
        )
    )


def _candidates(
    documents: DataFrame, sketches: Lookup, widths: Sequence[int]
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs with enough sketch hits at the given `widths`."""
    (max_minhash,) = sketches.rows.agg(F.max("minhash")).first()
    words = F.col("words")
    start = F.col("start")
    width = F.col("width")
    # xxhash64 ignores nulls, so one expression handles shingles of every width.
    indexed_words = enumerate(ngram_words(words, start, max(widths)))
    minhash = F.xxhash64(
        *(F.when(offset < width, word) for offset, word in indexed_words)
    )
    hashes = (
        documents.select("doc_id", _tokenize("text"))
        .withColumn("start", F.explode(ngram_starts(words, min(widths))))
        .withColumn(
            "width", F.explode(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])
        )
        .select(
            "doc_id",
            (F.size(words) - width + 1).alias("places"),
            minhash.alias("minhash"),
        )
        .where(F.col("minhash") <= F.lit(max_minhash))
    )
    has_enough_shingles = F.col("places") >= F.col("min_shingles")
    return (
        sketches.attach(hashes, ["minhash"], "inner", where=has_enough_shingles)
        .groupBy("doc_id", "item_id", "min_hits")
        .agg(F.size(F.collect_set("slot")).alias("hits"))
        .where(F.col("hits") >= F.col("min_hits"))
        .select("doc_id", "item_id")
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, width: int, min_percent: int
) -> DataFrame:
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive and min_percent between 1 and 100")
    full_text = F.array_join("words", " ")
    items = Lookup.of(
        deduplicate_by_id(benchmark.select("item_id", "text"), "item_id", "text")
        .select("item_id", _tokenize("text"))
        .withColumn("width", F.least(F.size("words"), F.lit(width)))
        .withColumn(
            "item_shingles", F.coalesce(_build_shingles(width), F.array(full_text))
        )
        .where(F.size("words") > 0)
        .drop("words")
    )
    widths = sorted(
        row.width for row in items.rows.select("width").distinct().collect()
    ) or [width]
    shingles = F.flatten(F.array_compact(F.array(*map(_build_shingles, widths))))
    sketches = Lookup.of(_build_minhash_sketches(items.rows, width, min_percent))
    # Each document's collected list is bounded by the number of benchmark items.
    candidates = Lookup.of(
        _candidates(documents, sketches, widths)
        .groupBy("doc_id")
        .agg(F.collect_list("item_id").alias("item_ids"))
    )
    pairs = (
        candidates.attach(documents.select("doc_id", "text"), ["doc_id"], "inner")
        .select("doc_id", "item_ids", _tokenize("text"))
        .select("doc_id", "item_ids", shingles.alias("shingles"))
        .select("doc_id", "shingles", F.explode("item_ids").alias("item_id"))
    )
    candidate_item_ids = candidates.rows.select(F.explode("item_ids").alias("item_id"))
    shared_shingles = F.col("shared_shingles")
    item_shingles = F.col("item_shingles")
    return (
        items.attach(pairs, ["item_id"], "inner", sized_by=candidate_item_ids)
        .select(
            "doc_id",
            "item_id",
            F.size(F.array_intersect("shingles", item_shingles))
            .cast("long")
            .alias("shared_shingles"),
            F.size(item_shingles).cast("long").alias("item_shingles"),
        )
        .where(100 * shared_shingles >= min_percent * item_shingles)
        .withColumn("containment", shared_shingles / item_shingles)
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the document-item pairs with a shingle containment of at least `min_percent`.

    Reads only `doc_id` and `text` from the documents, and `item_id` and `text` from the benchmark.
    Returns both ids, `shared_shingles`, `item_shingles` and their ratio, `containment`.
    Words are lowercased runs of letters and digits, so matching ignores punctuation and formatting.
    In scripts written without spaces, each character is a word. An item with fewer than `width`
    words is a single shingle and matches wherever its words appear consecutively. Texts are never
    truncated; a text that is null or has no words matches nothing. The threshold is inclusive.
    Rows with a null id are dropped, and rows that share an id are deduplicated by keeping the
    greatest text. If either input is empty, the result is empty.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    return _find_matches(documents, benchmark, width, min_percent)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Drop documents matched by `find_contamination`, keeping all columns and one row per id."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    return exclude_ids(
        documents, _find_matches(documents, benchmark, width, min_percent), "doc_id"
    )
