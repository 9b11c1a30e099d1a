"""Tests for fill-in-the-middle examples against a string-slicing reference. All texts are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.expected_sql import INFILLING_DIGESTS_SQL
from tallyhouse.llm.infilling import InfillingConfig, make_infilling, restore_infilling
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    get_physical_plan,
    collect_rows,
)

LONG_SENTINEL_CONFIG = InfillingConfig(7, 100, 50, "<|fim_prefix|>", "«middle»", "[s]")


def reference_infill(doc_id, text, config):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, spm_hash = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    sentinels = config.prefix_mark, config.middle_mark, config.suffix_mark
    is_ineligible = (
        doc_id is None or not text or any(sentinel in text for sentinel in sentinels)
    )
    if is_ineligible or sample_hash % 100 >= config.percent:
        return len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    blocks = dict(zip("pms", map(str.__add__, sentinels, parts)))
    form = "spm" if spm_hash % 100 < config.spm_percent else "psm"
    return (
        len(units),
        form,
        len(parts[0]),
        len(parts[1]),
        "".join(map(blocks.get, form)),
    )


def assert_matches_reference(spark, rows, config=InfillingConfig()):
    source_df = add_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows), "example", "restored", "form", "output"
    )
    result_df = restore_infilling(make_infilling(source_df, config), config)
    expected = [
        (n, *reference_infill(n, text or "", config), text or "", "clutter")
        for n, text in rows
    ]
    assert_rows(result_df.select("doc_id", "example.*", "restored", "form"), expected)


@pytest.mark.parametrize("recipe", [InfillingConfig(), LONG_SENTINEL_CONFIG])
def test_examples_match_reference_and_round_trip(spark, recipe):
    rng = random.Random(0)
    fragments = [
        *"word Z a é 語 😀 < > <P S> <M @ [ ` { [s".split(),
        " ",
        "\n",
        "\0",
        "é",
    ]
    texts = ("".join(rng.choices(fragments, k=n % 15)) for n in range(3000))
    assert_matches_reference(spark, list(enumerate(texts, -5)), recipe)


def test_edge_case_rows(spark):
    long_texts = [(n, "ünï cöde " * 150_001) for n in range(10, 13)] + [
        (13, "a" * 300_000)
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a <S> b"),
        *[(2**63 - 1, "x y")] * 2,
    ]
    assert_matches_reference(spark, rows + long_texts)


def test_malformed_outputs_restore_to_null(spark):
    malformed_rows = [
        ("<P>a<S>c<M>b", "spm"),
        ("<P>a<M>b", "psm"),
        ("<P>a<M>b<S>c", "psm"),
        ("abc", "psm"),
    ]
    rows = [*malformed_rows, (None, "psm"), ("abc", None), ("<S>c<P>a<M>b", "spm")]
    result_df = restore_infilling(
        frame(spark, "a string, b string", rows), output="a", form="b"
    )
    assert collect_rows(result_df.select("restored")) == [(None,)] * 6 + [("abc",)]


@pytest.mark.parametrize("mark", ["", "<S>", "<M>!", "##", ">x"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="sentinel"):
        InfillingConfig(prefix_mark=mark)


def test_empty_table_and_no_shuffle(spark):
    result_df = restore_infilling(make_infilling(make_documents_df(spark, [])))
    assert collect_rows(result_df) == [] and "Exchange" not in get_physical_plan(
        result_df
    )


def test_snapshot_matches_reference_sql(spark, snapshot):
    assert_matches_sql(
        queries.infilling_digests(spark, snapshot), INFILLING_DIGESTS_SQL, snapshot
    )
