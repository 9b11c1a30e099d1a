"""Lookup joins for fact tables whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.compare import join_null_safe
from tallyhouse.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES = "spark.tallyhouse.maxBroadcastBytes"
ROWS_PER_TASK = "spark.tallyhouse.rowsPerTask"

# Expected number of sampled rows for a key that exactly fills one task, when estimating skew.
_SAMPLES_PER_TASK = 200
# Caps the broadcast list of skewed keys. Any further key has a tiny share and is joined unsalted.
_MAX_SKEWED_KEYS = 100_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's size in a hash table: fixed overhead plus variable-length values."""
    size = F.lit(32 + 16 * len(rows.columns)).cast("bigint")
    for name, dtype in rows.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size += F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    return size


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key, flagged if small enough to broadcast."""

    rows: DataFrame
    is_small: bool
    measured_rows: int

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        max_bytes = int(rows.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))
        materialized, metrics = materialize_with_metrics(
            rows, size=F.sum(_estimate_row_bytes(rows)), count=F.count("*")
        )
        return cls(materialized, (metrics["size"] or 0) <= max_bytes, metrics["count"])

    @property
    def was_empty(self) -> bool:
        return not self.measured_rows

    def select(self, *columns: Column | str) -> Lookup:
        """Return this lookup with fewer or renamed columns."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> Lookup:
        return replace(self, rows=self.rows.where(condition))

    def remeasured(self) -> Lookup:
        """Recheck whether the table can be broadcast after a filter or projection."""
        return self if self.is_small else Lookup.of(self.rows)

    def matching(self, facts: DataFrame) -> DataFrame:
        """Semi join `facts` to this table on all of the table's columns."""
        return self.attach(facts, self.rows.columns, "left_semi")

    def narrow(self, facts: DataFrame) -> DataFrame:
        """Prefilter `facts` to a superset of the `matching` rows, without shuffling them."""
        return (
            self.matching(facts)
            if self.is_small
            else self.screen(facts, self.rows.columns)[0]
        )

    def attach(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        *,
        where: Column | None = None,
        sized_by: DataFrame | None = None,
    ) -> DataFrame:
        """Join `facts` to this table on `keys` and the optional extra condition `where`.

        A small table is broadcast. A large one uses a salted join: each skewed key's facts are
        spread over several tasks, and the table's rows for that key are replicated to each. Skew is
        estimated from `sized_by`, which may be a cheaper DataFrame with the same keys as `facts`.
        The estimate affects only partitioning, never the result. Spark cannot push filters down
        through the salting, so filter `facts` first.

        Except in a left join, a Bloom filter on the large table's keys prunes facts that cannot
        match before the shuffle. An anti join scans `facts` once more to return those rows.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the copied rows")
        if self.is_small:
            return _join(facts, F.broadcast(self.rows), keys, where, how)
        bloom = None if how == "left" else self._key_filter(facts, keys)
        if bloom is None:
            return self._shuffled(facts, keys, how, where, sized_by)
        joined = self._shuffled(bloom.passing(facts, keys), keys, how, where, sized_by)
        return (
            joined.union(bloom.failing(facts, keys)) if how == "left_anti" else joined
        )

    def screen(
        self, facts: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `facts` into candidates for `attach` and rows that definitely have no match.

        When matches are rare, this avoids most of a left join's shuffle at the cost of one more
        scan of `facts`. All rows are candidates if the table is broadcast or has no Bloom filter.
        """
        bloom = None if self.is_small else self._key_filter(facts, keys)
        if bloom is None:
            return facts, facts.limit(0)
        return bloom.passing(facts, keys), bloom.failing(facts, keys)

    def _key_filter(self, facts: DataFrame, keys: Sequence[str]) -> BloomFilter | None:
        lookup_keys = self.rows.select(*keys)
        # Equal values of different types hash differently.
        if lookup_keys.dtypes != facts.select(*keys).dtypes:
            return None
        return BloomFilter.of(lookup_keys, self.measured_rows)

    def _shuffled(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str,
        where: Column | None,
        sized_by: DataFrame | None,
    ) -> DataFrame:
        skewed_keys = find_skewed_keys(facts if sized_by is None else sized_by, keys)
        num_salts = F.coalesce("_slices", F.lit(1))
        # Salting by partition ID also spreads identical rows and is stable across task retries.
        salted = join_null_safe(facts, skewed_keys, keys, "left").withColumn(
            "_slice", F.pmod(F.spark_partition_id(), num_salts)
        )
        replicated = join_null_safe(self.rows, skewed_keys, keys, "left").withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = _join(
            salted.drop("_slices"),
            replicated.drop("_slices"),
            [*keys, "_slice"],
            where,
            how,
        )
        return joined.drop("_slice")


def find_skewed_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate which keys exceed the per-task row limit and how many tasks each needs."""
    capacity = rows_per_task(facts.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / capacity)
    skewed_keys = (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (fraction * capacity)).cast("int").alias("_slices"))
        .where(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"))
        .limit(_MAX_SKEWED_KEYS)
    )
    return F.broadcast(materialize(skewed_keys))


def _join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    where: Column | None,
    how: str,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    joined = facts.join(
        table.withColumnsRenamed(aliases), reduce(and_, conditions), how
    )
    return joined.drop(*aliases.values())
