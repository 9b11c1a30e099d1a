"""Detect license notices by n-gram matching and diagonal voting.

Each word trigram in a document is joined on its hash to the matching template positions. Matches
(votes) from the same notice share a diagonal: the document position minus the template position.
An inserted or deleted word shifts the rest of the notice to an adjacent diagonal, so nearby
diagonals are merged into one span, which is then verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import ngram_starts, ngram_words

_NGRAM_SIZE = 3
# Matches ASCII letters and digits, and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Limits the size of the broadcast table of template positions.
_MAX_TEMPLATE_WORDS = 500_000
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
_TEMPLATE_COLUMNS = ("template", "label", "template_words", "min_score")


@dataclass(frozen=True)
class Template:
    """A notice of at least three words. A `min_score` of 1 requires an exact word match."""

    label: str
    text: str
    min_score: float = 1.0


# Short phrases that identify the three most commonly requested licenses.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Names and standard text of common public licenses and rights reservations.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of"
        " the License at http://www.apache.org/licenses/LICENSE-2.0",
        0.8,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        0.75,
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation",
        0.95,
    ),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        0.75,
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        0.75,
    ),
    Template(
        "mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0", 0.75
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per n-gram. Too short a text gets one row with a null `place`."""
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    words, position = F.col("words"), F.col("place")
    return (
        df.withColumn(
            "words", F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
        )
        .drop("text")
        .withColumn("place", F.explode_outer(ngram_starts(words, _NGRAM_SIZE)))
        .withColumn("hash", F.xxhash64(*ngram_words(words, position, _NGRAM_SIZE)))
    )


def _ngram_text() -> Column:
    return F.concat_ws(" ", *ngram_words(F.col("words"), F.col("place"), _NGRAM_SIZE))


def _template_positions(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    lengths = [len(re.findall(_WORD_PATTERN, template.text)) for template in templates]
    if min(lengths, default=0) < _NGRAM_SIZE or sum(lengths) > _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give templates of {_NGRAM_SIZE} words or more, and {_MAX_TEMPLATE_WORDS} at most in all"
        )
    structs = (
        F.struct(
            F.lit(index).alias("template"),
            F.lit(template.label).alias("label"),
            F.lit(float(template.min_score)).alias("min_score"),
            F.lit(template.text).alias("text"),
        )
        for index, template in enumerate(templates)
    )
    return _explode_ngrams(
        spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
    ).select(
        "hash",
        "template",
        "label",
        "min_score",
        F.size("words").alias("template_words"),
        F.col("place").alias("template_place"),
        _ngram_text().alias("template_gram"),
    )


def _collect_diagonal_votes(documents: DataFrame, positions: DataFrame) -> DataFrame:
    """Collect `votes` per diagonal. Unmatched documents keep one row with a null template."""
    doc_pos = F.col("place")
    template_pos = F.col("template_place")
    vote = F.struct(
        doc_pos, template_pos, (_ngram_text() == F.col("template_gram")).alias("true")
    )
    return (
        _explode_ngrams(
            documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        )
        .join(F.broadcast(positions), "hash", "left")
        .where(template_pos.isNotNull() | (F.coalesce(doc_pos, F.lit(0)) == 0))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("diagonal", doc_pos - template_pos)
        .select(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal", vote.alias("vote"))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "diagonal")
        .agg(F.collect_set("vote").alias("votes"))
    )


def _merged(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into spans with `votes` in text order. Full matches stay separate."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    is_full = F.size("votes") == F.col("template_words") - _NGRAM_SIZE + 1
    drift = F.col("diagonal") - F.lag("diagonal").over(window)
    return (
        diagonals.withColumn(
            "opens", is_full | F.lag(is_full).over(window) | (drift > max_drift)
        )
        .withColumn("span", F.count_if("opens").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "span")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _align_votes(votes: Column) -> Column:
    """Chain the votes that advance in both document and template, skipping hash collisions."""

    def make_state(
        first: Column, doc_pos: Column, template_pos: Column, matched: Column
    ) -> Column:
        return F.struct(
            first.alias("first"),
            doc_pos.alias("place"),
            template_pos.alias("template_place"),
            matched.alias("words"),
        )

    def extend_alignment(acc: Column, vote: Column) -> Column:
        deltas = (vote[field] - acc[field] for field in ("place", "template_place"))
        new_words = F.least(F.lit(_NGRAM_SIZE), *deltas)
        first = F.coalesce(acc["first"], vote["place"])
        updated = make_state(
            first, vote["place"], vote["template_place"], acc["words"] + new_words
        )
        return F.when(vote["true"] & (new_words > 0), updated).otherwise(acc)

    null_pos = F.lit(None).cast("int")
    return F.aggregate(
        votes, make_state(null_pos, null_pos, null_pos, F.lit(0)), extend_alignment
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = (*BASE_PHRASES, *NOTICES),
    max_drift: int = 4,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and the `spans` that match a license template.

    Each span has a `first_word` and `last_word` (zero-based), the `template` index and `label`, and
    a `score`: the matched word count divided by the span or template length, whichever is greater.
    Diagonals up to `max_drift` words apart are merged. Matching ignores ASCII case and ASCII
    punctuation. Spans are in text order and may overlap.

    Reads only `doc_id` and the full `text`. Null or empty text has no words and no spans. Rows are
    deduplicated by id and text; a null id is treated like any other id. Empty input returns no
    rows.
    """
    positions = _template_positions(documents.sparkSession, templates)
    aligned = F.col("aligned")
    last_word = aligned["place"] + _NGRAM_SIZE - 1
    score = aligned["words"] / F.greatest(
        "template_words", last_word - aligned["first"] + 1
    )
    span = F.struct(
        aligned["first"].cast("long").alias("first_word"),
        last_word.cast("long").alias("last_word"),
        "template",
        "label",
        score.alias("score"),
    )
    verified_span = F.when(score >= F.col("min_score"), span)
    return (
        _merged(_collect_diagonal_votes(documents, positions), max_drift)
        .withColumn("aligned", _align_votes(F.col("votes")))
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sort_array(F.collect_list(verified_span)).alias("spans"))
        .drop("text_hash")
    )
