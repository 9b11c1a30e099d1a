"""Predefined corpus queries. Each takes a session and a directory of `<table>.parquet` files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.filter_audit import audit_filters, standard_filters
from tallyhouse.llm.infilling import make_infilling, restore_infilling
from tallyhouse.llm.jaccard import cluster_near_duplicates
from tallyhouse.llm.language import identify_language, train_language_models
from tallyhouse.llm.licenses import BASE_PHRASES, scan_licenses
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.mixing import MixConfig, plan_mix, cyclic_weights
from tallyhouse.llm.pieces import decode_pieces, encode_pieces
from tallyhouse.llm.search import quantize, top_k
from tallyhouse.llm.tokens import count_tokens

STANDARD_MIX = MixConfig(cyclic_weights([5, 2, 1]), budget_share=1.0, max_epochs=3)
CONTEXT_TOKENS = 2048


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains at least 80% of the item."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, sf_dir, "documents")
    models = train_language_models(documents.where(~held_out))
    return identify_language(documents, models).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base phrase positions and the labels of all its license notices."""

    def concat_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    spans = F.col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        concat_labels(base_spans).alias("base_labels"),
        concat_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["score"]), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    sampled_words = F.col("size") * F.size("offsets")
    return plan_mix(read_table(spark, sf_dir, "documents"), STANDARD_MIX).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length.

    Reads `word_bpe_49k.json` from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return count_tokens(read_table(spark, sf_dir, "documents"), vocab_path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five matches for every 50th embedding, after quantising to steps of 1/256."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), scale=256)
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def piece_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's piece ids and decoded text, and the byte count they span.

    Reads `piece_bpe_32k.model` from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    ids = F.col("pieces.ids")
    offsets = F.col("pieces.offsets")
    encoded = encode_pieces(read_table(spark, sf_dir, "documents"), model_path).select(
        "doc_id",
        ids.alias("ids"),
        (F.element_at(offsets, -1) - offsets[0]).alias("spanned_bytes"),
    )
    return decode_pieces(encoded, model_path, "ids").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("spanned_bytes").cast("long"),
    )


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of its example and restored text."""
    return restore_infilling(
        make_infilling(read_table(spark, sf_dir, "documents"))
    ).select(
        "doc_id",
        F.col("example.n_units").alias("n"),
        "example.form",
        "example.prefix_chars",
        "example.middle_chars",
        F.sha2("example.output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report removals per language for every order of the standard filters and exact deduplication."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(documents, labels, standard_filters())
