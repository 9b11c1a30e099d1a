"""Test token counts against the `tokenizers` package."""

import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.tokens import count_tokens
from tests.llm.support import (
    make_documents_df,
    read_snapshot_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's WE'LL don't 'tis '' 12,345.6",
    "It's WE'LL don't 'tis '' 12,345.6",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́x K ﬁ 한국어 한",
    "a\x00b\x1cc\x85d e f　g​h 👩‍👩‍👧 ½²",
    "a" * 50_001 + " " + "ab" * 999 + " " + "!" * 777,
    "the quick brown fox " * 50_000,
]


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_reference_tokens(name, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_reference_for_edge_case_and_random_texts(spark, name):
    rng = random.Random(0)
    alphabets = [
        "ab ",
        "etaoinshr' .-1\n",
        [chr(n) for n in range(0x110000) if n >> 11 != 0x1B],
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randrange(200)))
        for alphabet in alphabets
        for _ in range(200)
    ]
    counts_df = count_tokens(
        add_conflicting_columns(make_documents_df(spark, texts), "n_tokens"),
        get_vocabulary_path(name),
    )
    assert_rows(
        counts_df.drop("text"), list(enumerate(count_reference_tokens(name, texts)))
    )


@pytest.mark.parametrize("texts", [[], [None], [" "]])
def test_handles_input_without_tokens(spark, texts):
    counts_df = count_tokens(
        make_documents_df(spark, texts), get_vocabulary_path("word_bpe_49k.json")
    )
    assert_rows(counts_df.select("n_tokens"), [(0,)] * len(texts))


def test_rejects_vocabulary_with_out_of_order_merges(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(get_vocabulary_path("word_bpe_49k.json")).read_text()
    )
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="before the merge"):
        count_tokens(make_documents_df(spark, []), str(tmp_path / "reversed.json"))


def test_snapshot_token_counts_match_reference(spark, snapshot):
    snapshot_rows = read_snapshot_rows(snapshot, "documents")
    counts = count_reference_tokens(
        "word_bpe_49k.json", [row["text"] for row in snapshot_rows]
    )
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), count, count > 2048)
        for row, count in zip(snapshot_rows, counts)
    ]
    assert_rows(queries.token_counts(spark, snapshot), expected)
