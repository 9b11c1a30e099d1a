"""Map the fields of source files to columns using each file's header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# More distinct names than this indicates that the files' first lines are not headers.
MAX_COLUMNS = 10_000


def is_valid_header(header_names: Column) -> Column:
    """Check that all header names are unique and non-empty."""
    return F.size(F.array_except(header_names, F.array(F.lit("")))) == F.size(
        header_names
    )


def header_matches_columns(
    header_names: Column, columns: Sequence[str], allow_extra_columns: bool
) -> Column:
    """Check that a header contains every column exactly once, with no extras unless allowed."""
    expected_names = F.lit(list(columns))
    matched_names = F.filter(
        header_names, lambda name: F.array_contains(expected_names, name)
    )
    return (F.size(F.array_except(expected_names, header_names)) == 0) & (
        F.size(matched_names if allow_extra_columns else header_names) == len(columns)
    )


def get_field_positions(header_names: Column, columns: Sequence[str]) -> Column:
    """Return a header's `width` and the columns' zero-based positions (`places`), -1 if missing."""
    expected_names = F.lit(list(columns))
    positions = F.transform(
        expected_names,
        lambda name: (F.array_position(header_names, name) - 1).cast("int"),
    )
    return F.struct(F.size(header_names).alias("width"), positions.alias("places"))


def collect_header_columns(headers_df: DataFrame, by_header: bool) -> list[str]:
    """Collect the distinct `names` from valid headers, in order of first appearance by `_file`.

    Unless `by_header` is set, all headers must agree on the name at each position.
    """
    header_names = F.col("names")
    column_stats = (
        headers_df.where(is_valid_header(header_names))
        .select("_file", F.posexplode(header_names).alias("place", "name"))
        .groupBy("name")
        .agg(
            F.min(F.struct("_file", "place")).alias("seen"),
            F.min("place"),
            F.max("place"),
        )
        .orderBy("seen")
        .take(MAX_COLUMNS + 1)
    )
    if not column_stats:
        raise ValueError("no file has a readable header")
    if len(column_stats) > MAX_COLUMNS:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} columns")
    for position, (name, _, *position_bounds) in enumerate(column_stats):
        if not by_header and set(position_bounds) != {position}:
            raise ValueError(
                f"the headers differ on the place of {name!r}; load them by header"
            )
    return [row.name for row in column_stats]


def deduplicate_column_names(spark: SparkSession, columns: Sequence[str]) -> list[str]:
    """Append `_` to duplicate names until they are unique, respecting `spark.sql.caseSensitive`."""
    normalize = (
        str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
    )
    source_names = set(map(normalize, columns))
    unique_names = {}
    for name in columns:
        if normalize(name) in unique_names:
            while normalize(name) in unique_names or normalize(name) in source_names:
                name += "_"
        unique_names[normalize(name)] = name
    return list(unique_names.values())
