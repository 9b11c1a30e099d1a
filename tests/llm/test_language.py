"""Tests for language identification on two synthetic languages and the snapshot documents."""

import math
import random
import zlib
from collections import Counter

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language import (
    TrainingConfig,
    drop_rejected,
    identify_language,
    train_language_models,
)
from tests.llm.support import (
    make_documents_df,
    read_snapshot_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows, frame, get_physical_plan, collect_rows

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru", "né"],
    "zh": ["zhb", "or", "est", "ul", "wy"],
}


def make_utterance(language, seed, num_words=40):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


TRAINING_ROWS = [
    (language, make_utterance(language, seed))
    for language in SYLLABLES
    for seed in range(80)
]


@pytest.fixture(scope="module")
def models(spark):
    edge_cases = [(None, "no label"), ("ka", None), ("xx", "123"), ("zh", "")]
    return train_language_models(
        add_conflicting_columns(
            frame(spark, LABELLED_SCHEMA, TRAINING_ROWS + edge_cases), "held_back"
        )
    )


def extract_char_ngrams(text):
    padded = "   " + text + " "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_kneser_ney(texts):
    """Return an n-gram probability function using the textbook Kneser-Ney recursion over dictionaries."""
    counts = {
        4: Counter(ngram for text in texts for ngram in extract_char_ngrams(text))
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2.0**-16
        order_counts = counts[len(ngram)]
        backoff_prob = probability(ngram[1:])
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return backoff_prob
        return (
            max(order_counts[ngram] - 0.75, 0)
            + 0.75 * len(successor_counts) * backoff_prob
        ) / sum(successor_counts)

    return probability


def test_cross_entropy_matches_reference_model(spark, models):
    texts = [
        make_utterance("ka", 999),
        make_utterance("zh", 999),
        "kato unknown zhbor",
        "é",
    ]
    reference_models = {
        lang: reference_kneser_ney(t for label, t in TRAINING_ROWS if label == lang)
        for lang in SYLLABLES
    }

    def predict_language(text):
        ngrams = extract_char_ngrams(text)
        return min(
            (-sum(math.log2(p(g)) for g in ngrams) / len(ngrams), lang)
            for lang, p in reference_models.items()
        )

    result_df = identify_language(make_documents_df(spark, texts), models)
    expected = [(doc_id, *predict_language(text)) for doc_id, text in enumerate(texts)]
    assert_rows(result_df.select("doc_id", "cross_entropy", "lang_pred"), expected)
    assert get_physical_plan(result_df).count("best_fit(") == 1


def test_edge_case_rows(spark, models):
    cases = [
        (None, "und", True),
        ("", "und", True),
        ("12 + 3 = 15 😀", "und", True),
        ("KATO, mi!", "ka", False),
        ("KATO, mi!", "ka", False),
        (make_utterance("zh", 1, 300_000), "zh", False),
        ("kato " + "совсем другой язык " * 10, "ka", True),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [case[0] for case in cases]),
        "score",
        "rejected",
        "fit",
    )
    result_df = identify_language(docs_df, models)
    assert_rows(result_df.select("text", "lang_pred", "rejected"), cases)
    for language, score in collect_rows(result_df.select("lang_pred", "score")):
        assert score == 0 if language == "und" else 0.5 <= score <= 1
    accepted_df = drop_rejected(docs_df, models).drop("text")
    assert_rows(accepted_df, [(doc_id, *["clutter"] * 3) for doc_id in (3, 4, 5)])


def test_breaks_ties_by_language_name(spark):
    identical_models = train_language_models(
        frame(spark, LABELLED_SCHEMA, [("b", "same text"), ("a", "same text")])
    )
    result_df = identify_language(make_documents_df(spark, ["text"]), identical_models)
    assert_rows(result_df.select("lang_pred", "score", "rejected"), [("a", 0.5, False)])


def test_pruned_models_respect_size_limit_and_classify_correctly(spark):
    config = TrainingConfig(max_grams=30)
    pruned = train_language_models(
        frame(spark, LABELLED_SCHEMA, TRAINING_ROWS), training=config
    )
    assert sum(len(arrays[0]) for arrays in pruned.arrays.values()) <= 60
    result_df = identify_language(frame(spark, LABELLED_SCHEMA, TRAINING_ROWS), pruned)
    assert result_df.where("lang_pred <> lang OR rejected").isEmpty()


@pytest.mark.parametrize(("share", "cuts_models"), [(0.8, False), (0.3, True)])
def test_models_over_broadcast_limit_are_not_pruned_and_scores_match(
    spark, models, as_if_large, monkeypatch, share, cuts_models
):
    num_ngrams = sum(len(arrays[0]) for arrays in models.arrays.values())
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(shard):
        broadcast_sizes.append(sum(len(arrays[0]) for arrays in shard.values()))
        return original_broadcast(shard)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    config = TrainingConfig(broadcast_grams=int(share * num_ngrams))
    sharded = train_language_models(
        frame(spark, LABELLED_SCHEMA, TRAINING_ROWS), training=config
    )
    assert not sharded.arrays and sharded.table.count() == num_ngrams
    assert max(broadcast_sizes) <= config.broadcast_grams
    assert (sum(map(len, sharded.shards)) > len(SYLLABLES)) == cuts_models
    assert sharded.limits == pytest.approx(models.limits)
    texts = [
        None,
        "",
        "12",
        "é",
        *["KATO, mi!"] * 2,
        make_utterance("zh", 999),
        "kato совсем другой",
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "key", "fit", "score", "row"
    )
    result_df, expected_df = (
        identify_language(docs_df, model_set) for model_set in (sharded, models)
    )
    assert result_df.dtypes == expected_df.dtypes
    assert_rows(result_df, collect_rows(expected_df))
    assert identify_language(make_documents_df(spark, []), sharded).isEmpty()


def test_empty_tables(spark, models):
    assert identify_language(make_documents_df(spark, []), models).isEmpty()
    empty_models = train_language_models(frame(spark, LABELLED_SCHEMA, []))
    result_df = identify_language(
        make_documents_df(spark, ["words", None]), empty_models
    )
    expected = [(0, "und", False), (1, "und", True)]
    assert_rows(result_df.select("doc_id", "lang_pred", "rejected"), expected)


def test_held_out_documents_are_identified_and_accepted(spark, snapshot):
    docs_by_id = {
        row["doc_id"]: row for row in read_snapshot_rows(snapshot, "documents")
    }
    predictions = queries.document_languages(spark, snapshot).collect()
    assert len(predictions) == len(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    eval_rows = [
        row
        for row in predictions
        if row.held_out and None not in docs_by_id[row.doc_id].values()
    ]
    assert sum(
        row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in eval_rows
    ) >= 0.97 * len(eval_rows)
    assert sum(row.rejected for row in eval_rows) <= 0.01 * len(eval_rows)


@pytest.mark.parametrize("learned", [("de", "es", "fr"), ("de", "en", "fr"), ("fr",)])
def test_rejects_unseen_languages_in_same_script(spark, snapshot, learned):
    rows = [
        (row["lang"] if row["lang"] in learned else None, row["text"])
        for row in read_snapshot_rows(snapshot, "documents")
        if row["lang"] and row["text"]
    ]
    docs_df = frame(spark, LABELLED_SCHEMA, rows)
    predictions = (
        identify_language(docs_df, train_language_models(docs_df))
        .drop("text")
        .collect()
    )
    seen_rejection_flags = [row.rejected for row in predictions if row.lang]
    unseen_rejection_flags = [row.rejected for row in predictions if not row.lang]
    assert sum(unseen_rejection_flags) >= 0.95 * len(unseen_rejection_flags)
    assert sum(seen_rejection_flags) <= 0.01 * len(seen_rejection_flags)
