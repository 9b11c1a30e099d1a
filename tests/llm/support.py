"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow.dataset as ds

from tests.support import frame, get_physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def random_words(seed, length):
    """Sample words from a vocabulary large enough that different seeds share no shingles."""
    generator = random.Random(seed)
    return [f"w{generator.randrange(10**6)}" for _ in range(length)]


def make_documents_df(spark, texts):
    """Build a documents DataFrame from strings or word lists, using their positions as IDs."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return frame(spark, DOCUMENT_SCHEMA, list(enumerate(joined_texts)))


def add_conflicting_columns(df, *names):
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clutter' AS `{name}`" for name in names))


def read_snapshot_rows(snapshot, table):
    return ds.dataset(f"{snapshot}/{table}.parquet").to_table().to_pylist()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
