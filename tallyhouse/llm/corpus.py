"""Shared helpers for reading corpus tables and handling ids, words and n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup
from tallyhouse.session import configure

_SMALL_TABLE_BYTES = 128 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning a small table with few files to use all cores."""
    df = configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_partitions = min(spark.sparkContext.defaultParallelism, size_bytes >> 20)
    if size_bytes < _SMALL_TABLE_BYTES and len(df.inputFiles()) < num_partitions:
        return df.repartition(num_partitions)
    return df


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already sets it.

    The executor and the Python worker each hold several copies of a batch in memory.
    """
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "8m"))


def join_by_id(df: DataFrame, lookup: Lookup, key: str, how: str) -> DataFrame:
    """Join `df` to `lookup` on `key`, packing its columns in a struct to avoid name collisions."""
    packed = df.select(key, F.struct("*").alias("row"))
    joined = lookup.attach(packed, [key], how)
    return joined.select("row.*", *joined.columns[2:])


def deduplicate_by_id(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order_col` value.

    Rows with a null key are dropped. Only the key column and the rows with duplicate keys are
    aggregated.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_keys = Lookup.of(
        df.groupBy(key).count().where(F.col("count") > 1).select(key)
    )
    if duplicate_keys.was_empty:
        return df
    row_struct = F.struct("*")
    deduplicated = (
        join_by_id(df, duplicate_keys, key, "left_semi")
        .select(
            key,
            row_struct.alias("row"),
            F.struct(order_col, F.to_json(row_struct)).alias("order"),
        )
        .groupBy(key)
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )
    return join_by_id(df, duplicate_keys, key, "left_anti").union(deduplicated)


def exclude_ids(df: DataFrame, excluded_ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `excluded_ids`."""
    return join_by_id(
        df, Lookup.of(excluded_ids.select(key).distinct()), key, "left_anti"
    )


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    num_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def ngram_starts(words: Column, ngram_size: int) -> Column:
    """Return the start index of each n-gram, or null if there are fewer than `ngram_size` words."""
    return F.when(
        F.size(words) >= ngram_size, F.sequence(F.lit(0), F.size(words) - ngram_size)
    )


def ngram_words(words: Column, start: Column, ngram_size: int) -> list[Column]:
    """Return the n-gram at index `start` as one column per word, to avoid copying the array."""
    return [F.get(words, start + offset) for offset in range(ngram_size)]
