"""Build a training mix: language filtering, deduplication, decontamination and source weighting.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve the document schema.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.language import drop_rejected, train_language_models
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.queries import STANDARD_MIX
from tallyhouse.scratch import materialize_with_cleanup


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled languages and drop texts that match none or contain no letters.

    Unlabelled documents are scored like any other, and duplicate rows are scored independently.
    Long texts are not truncated. If languages tie, the first by name determines the threshold.
    """
    return drop_rejected(docs, train_language_models(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    Texts with no words are all kept. Long texts are not truncated, and the similarity threshold
    is inclusive. This and later stages drop rows with a null id and count each id only once.
    """
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    Long texts are not truncated, and the containment threshold is inclusive.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def sample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per sampled copy of a document, with its `epoch` and position (`mix_offset`).

    A null source is weighted like any other, and texts with no words are excluded. Long texts are
    included in full or skipped, and ties in finish time are broken by id. Existing `epoch` and
    `mix_offset` columns are overwritten.
    """
    return mix_sources(docs, STANDARD_MIX)


STAGES = [
    ("language_id", filter_known_languages),
    ("jaccard_dedup", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("source_mixing", sample_by_source_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table. Empty input produces empty output.

    Extra columns pass through, except `epoch` and `mix_offset`, which the last stage sets.
    Each stage's output is materialized as Parquet in the shared directory for the next to read.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
