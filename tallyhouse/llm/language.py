"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled texts and converts the counts to discounted
probabilities. Each model is then broadcast as sorted arrays of n-gram hashes. A text is assigned
the language with the lowest cross-entropy (bits per character), and is rejected if that exceeds
the threshold calibrated for the language. See Chen and Goodman, "An empirical study of smoothing
techniques for language modeling" (1998).

Models too large for one broadcast are sharded, with one pass over the texts per shard. A shard
holds several languages, or part of one. Apart from the unigram, all n-grams that predict a
character share the preceding character, which serves as the shard key. A model is range-partitioned
on that key, with its unigrams replicated to every partition, so a text's total bit cost is the sum
of its costs across partitions.
"""

from __future__ import annotations

import sys
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    lookup_sorted,
    lengths_to_offsets,
    row_sums,
    slice_by_bytes,
)
from tallyhouse.llm.corpus import (
    join_by_id,
    set_default_arrow_batch_size,
    sanitize_utf8,
)
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
    scratch_scope,
)

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 20
_SPACE = ord(" ")
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Uniform base probability of a letter, independent of the language.
_UNSEEN_LETTER_PROB = 2.0**-16
_MIN_WEIGHT = 1e-15
# One in this many labelled texts is held out of the calibration models to set rejection thresholds.
_CALIBRATION_FOLDS = 10
# Added to the text length in the rejection check, so a few unusual letters do not cause rejection.
_GRACE_CHARACTERS = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for training the language models.

    By default, all labelled texts are counted and all n-grams are kept. Models with up to
    `broadcast_grams` n-grams across all languages (about 20 bytes each) use a single broadcast.
    Larger ones are split into shards of that size, with the same results. Set `max_grams` to prune
    for speed: only the n-grams with the highest relative frequency in their language are kept, and
    the remaining probability mass backs off to shorter n-grams.

    A language's rejection threshold is the `1 - false_rejections` quantile of its held-out
    cross-entropies, and at least a margin above their median. The margin is calibrated on the
    cross-entropy of other languages under the model and is capped at `max_margin`.
    """

    order: int = 4
    discount: float = 0.75
    max_grams: int | None = None
    false_rejections: float = 0.001
    max_margin: float = 2.0
    broadcast_grams: int = 3_000_000


@dataclass(frozen=True)
class LanguageModels:
    """Trained models and rejection thresholds for each language.

    `arrays` holds sorted n-gram hashes, their probabilities, sorted context hashes and their
    interpolation weights. `limits` holds the bits per character above which a text is rejected.

    Models too large for one broadcast have a `table` of `lang`, `gram` and `probability`, from
    which the arrays are built one shard at a time. Each entry of `shards` maps languages to shard
    key ranges. The table is valid until the `scratch_scope` enclosing the training call exits.
    """

    order: int
    languages: list[str]
    arrays: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    limits: dict[str, float] = field(default_factory=dict)
    table: DataFrame | None = None
    shards: Sequence[dict[str, range]] = ()


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Rows of different widths hash differently."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_FACTOR
        hashes += column
    return hashes


def _to_code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)


def _decode_ngrams(ngrams: np.ndarray) -> pa.Array:
    return pa.array(ngrams.view(f"<U{ngrams.shape[1]}").ravel(), pa.string())


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the one ending at each character, and text lengths.

    Texts are first normalized to lowercase alphabetic words, each followed by one space.
    """
    texts = texts.cast(pa.string()).fill_null("")
    padded = pc.binary_join_element_wise(" " * order, texts, " ", "")
    code_points = _to_code_points(padded)
    normalization_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(normalization_map):
        normalization_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else _SPACE
        )
    code_points = normalization_map[code_points]

    is_letter = code_points != _SPACE
    is_scored = is_letter | np.roll(is_letter, 1)
    lengths = pc.utf8_length(padded).to_numpy()
    keep_mask = is_scored.copy()
    keep_mask[lengths_to_offsets(lengths)[:-1, None] + np.arange(order)] = True
    windows = np.lib.stride_tricks.sliding_window_view(code_points[keep_mask], order)
    starts = np.flatnonzero(is_scored[keep_mask]) - (order - 1)

    encoded = pa.array(_hash_ngrams(windows)[starts]).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.intp)
    distinct_starts[ngram_indices] = starts
    return windows[distinct_starts], ngram_indices, row_sums(is_scored, lengths)


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, in total (`seen`) and without the holdout (`seen_in_trial`)."""

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = pa.table(batch).select(["lang", "held_back"])
            indexed = labels.append_column("row", pa.array(np.arange(len(batch))))
            groups = indexed.group_by(labels.column_names).aggregate([("row", "list")])
            for group in groups.to_pylist():
                texts = batch["text"].take(group["row_list"])
                for chunk in slice_by_bytes(texts, _SLICE_BYTES):
                    ngrams, ngram_indices, _ = _extract_ngrams(texts[chunk], order)
                    columns = {
                        "lang": pa.repeat(group["lang"], len(ngrams)),
                        "held_back": pa.repeat(group["held_back"], len(ngrams)),
                        "gram": _decode_ngrams(ngrams),
                        "seen": np.bincount(ngram_indices),
                    }
                    yield from pa.table(columns).to_batches()

    return (
        labelled.mapInArrow(
            count_batch_ngrams, "lang string, held_back boolean, gram string, seen long"
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("seen").alias("seen"),
            F.sum(F.when(~F.col("held_back"), F.col("seen"))).alias("seen_in_trial"),
        )
    )


def _ngram_context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1).alias("context")


def _compute_discounted_probabilities(
    counts: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Compute the discounted `probability` of each retained n-gram of every order, for the final
    models and for the calibration (`trial`) models, which exclude the held-out texts.
    """
    model_keys = ["lang", "trial"]
    stacked_counts = F.stack(
        F.lit(2), F.lit(False), "seen", F.lit(True), "seen_in_trial"
    )
    highest_order = counts.select(
        "lang", "gram", stacked_counts.alias("trial", "seen")
    ).where(F.col("seen") > 0)

    suffix_offset = F.col("cut")
    # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    adjusted_count = F.when(
        F.length("gram") == training.order, F.col("seen")
    ).otherwise(F.size("before"))
    # Each window partition has at most one row per letter of the alphabet.
    context_window = Window.partitionBy(*model_keys, _ngram_context("gram"))
    ngrams = (
        highest_order.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.lit(training.order - 1)))
        )
        .groupBy(*model_keys, F.substr("gram", suffix_offset + 1).alias("gram"))
        .agg(
            F.sum("seen").alias("seen"),
            F.collect_set(F.substr("gram", suffix_offset, F.lit(1))).alias("before"),
        )
        .withColumn(
            "probability",
            (adjusted_count - training.discount)
            / F.sum(adjusted_count).over(context_window),
        )
    )
    if training.max_grams is None:
        return ngrams.select(*model_keys, "gram", "probability")

    totals = Lookup.of(
        highest_order.groupBy(*model_keys).agg(F.sum("seen").alias("total"))
    )
    # Quantize to eighths of a bit, giving about 500 buckets. Add a one-bit penalty per character,
    # because a long n-gram can back off to shorter ones.
    bits = F.log2(F.col("total") / F.col("seen")) + F.length("gram")
    rarity = F.floor(8 * bits).alias("rarity")
    scored = totals.attach(ngrams, model_keys, "inner").select(
        *model_keys, "gram", "probability", rarity
    )
    scored = materialize(scored)
    histogram = sorted(scored.groupBy("rarity").count().collect())
    cumulative_counts = zip(histogram, accumulate(count for _, count in histogram))
    max_rarity = max(
        (row.rarity for row, n in cumulative_counts if n <= 2 * training.max_grams),
        default=-1,
    )
    return scored.where(F.col("rarity") <= max_rarity).drop("rarity")


def _collect_models(entries: pa.Table, order: int) -> LanguageModels:
    arrays = {}
    for language in sorted(entries["lang"].unique().to_pylist()):
        language_entries = entries.filter(pc.equal(entries["lang"], language))
        by_length = []
        for length in range(1, order + 1):
            rows = language_entries.filter(
                pc.equal(pc.utf8_length(language_entries["gram"]), length)
            )
            code_points = _to_code_points(rows["gram"]).reshape(-1, length)
            by_length.append(
                (
                    _hash_ngrams(code_points),
                    _hash_ngrams(code_points[:, :-1]),
                    rows["probability"],
                )
            )
        ngram_hashes, contexts, probabilities = map(np.concatenate, zip(*by_length))
        contexts, context_indices = np.unique(contexts, return_inverse=True)
        backoff_weights = np.maximum(
            1 - np.bincount(context_indices, probabilities), _MIN_WEIGHT
        )
        sort_indices = np.argsort(ngram_hashes)
        arrays[language] = (
            ngram_hashes[sort_indices],
            probabilities[sort_indices],
            contexts,
            backoff_weights,
        )
    return LanguageModels(order, list(arrays), arrays)


def _shard_key() -> Column:
    """Return the second-to-last code point of `gram`, or 0 for a unigram."""
    return F.ascii(F.right(_ngram_context("gram"), F.lit(1)))


def _split_into_shards(
    key_counts: Sequence[tuple[int, int]], max_size: int
) -> Iterator[tuple[range, int]]:
    """Split a model into shard key ranges with their n-gram counts. A single key is never split."""
    unigram_count = dict(key_counts).get(0, 0)
    start_key, size = 0, 0
    for shard_key, count in key_counts:
        if size + count > max_size and size > unigram_count:
            yield range(start_key, shard_key), size
            start_key, size = shard_key, unigram_count
        size += count
    yield range(start_key, sys.maxunicode + 1), size


def _build_models(entries: DataFrame, training: TrainingConfig) -> LanguageModels:
    # Small enough to collect: one row per language and letter of its alphabet.
    key_counts = sorted(entries.groupBy("lang", _shard_key()).count().collect())
    shards, remaining_capacity = [], 0
    for language, language_counts in groupby(key_counts, lambda row: row.lang):
        for key_range, size in _split_into_shards(
            [row[1:] for row in language_counts], training.broadcast_grams
        ):
            if size > remaining_capacity or language in shards[-1]:
                shards = [*shards, {}]
                remaining_capacity = training.broadcast_grams
            shards[-1][language], remaining_capacity = (
                key_range,
                remaining_capacity - size,
            )
    if len(shards) <= 1:
        return _collect_models(entries.toArrow(), training.order)
    languages = sorted({row.lang for row in key_counts})
    return LanguageModels(
        training.order, languages, {}, table=entries.drop("trial"), shards=shards
    )


def _compute_bit_costs(
    texts: pa.Array, arrays: dict, order: int, shard: dict[str, range] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bit cost under each model (or its part in `shard`), and its length."""
    ngrams, ngram_indices, lengths = _extract_ngrams(texts, order)
    shard_keys = ngrams[:, -2] if order > 1 else np.zeros(len(ngrams))
    by_length = []
    for length in range(1, order + 1):
        suffixes = ngrams[:, -length:]
        hashes, first_indices, inverse = np.unique(
            _hash_ngrams(suffixes), return_index=True, return_inverse=True
        )
        by_length.append((hashes, _hash_ngrams(suffixes[first_indices, :-1]), inverse))
    bits = np.empty((len(texts), len(arrays)))
    for model_index, (
        language,
        (vocabulary, probabilities, contexts, weights),
    ) in enumerate(arrays.items()):
        probability = np.full(len(ngrams), _UNSEEN_LETTER_PROB)
        for ngram_hashes, context_hashes, inverse in by_length:
            probability *= lookup_sorted(contexts, weights, context_hashes, 1.0)[
                inverse
            ]
            probability += lookup_sorted(vocabulary, probabilities, ngram_hashes, 0.0)[
                inverse
            ]
        if shard:
            probability[
                (shard_keys < shard[language].start)
                | (shard_keys >= shard[language].stop)
            ] = 1
        bits[:, model_index] = row_sums((-np.log2(probability))[ngram_indices], lengths)
    return bits, lengths


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _best_language_match(
    spark: SparkSession, models: LanguageModels, text_col: str
) -> Column:
    """Return a struct with the most likely `lang`, its `bits` and posterior `score`, the text
    length (`characters`), and the bit `costs` under all models, ordered by language name.
    """
    broadcast_models = spark.sparkContext.broadcast(models.arrays)
    order = models.order

    def predict_chunk(texts: pa.Array) -> pa.Array:
        bits, lengths = _compute_bit_costs(texts, broadcast_models.value, order)
        if not broadcast_models.value:
            bits = np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        is_undetermined = (lengths == 0) | (not broadcast_models.value)
        best_indices = pa.array(bits.argmin(axis=1), mask=is_undetermined)
        columns = {
            "lang": pa.array(list(broadcast_models.value), pa.string()).take(
                best_indices
            ),
            "bits": pa.array(min_bits, mask=is_undetermined),
            "score": np.where(
                is_undetermined, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "characters": lengths,
            "costs": _matrix_to_list_array(bits),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(
        "lang string, bits double, score double, characters long, costs array<double>"
    )
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict_chunk(texts[chunk])
                for chunk in slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )

    return predict_language(sanitize_utf8(text_col))


def _write_shard_costs(
    texts: DataFrame, models: LanguageModels, shard_index: int, output_dir: str
) -> None:
    """Score the texts against one shard and write `key`, `characters` and `costs` to Parquet."""
    shard = models.shards[shard_index]
    order = models.order
    shard_key = _shard_key()
    shard_filters = (
        (F.col("lang") == language)
        & ((shard_key == 0) | shard_key.between(key_range[0], key_range[-1]))
        for language, key_range in shard.items()
    )
    entries = models.table.where(
        F.array_contains(F.array(*shard_filters), True)
    ).toArrow()
    broadcast_models = texts.sparkSession.sparkContext.broadcast(
        _collect_models(entries, order).arrays
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
                bits, lengths = _compute_bit_costs(
                    batch["text"][chunk], broadcast_models.value, order, shard
                )
                columns = [batch["key"][chunk], lengths, _matrix_to_list_array(bits)]
                yield pa.record_batch(columns, ["key", "characters", "costs"])

    costs = texts.mapInArrow(
        score_batches, "key binary, characters long, costs array<double>"
    )
    costs.write.parquet(f"{output_dir}/shard={shard_index}")
    broadcast_models.destroy()


def _match_languages_sharded(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Compute the `_best_language_match` struct (`fit`) for each `key`, using sharded models.

    Shuffles one row per text and shard.
    """
    costs_dir = new_scratch_path(texts.sparkSession, "costs")
    for shard_index in range(len(models.shards)):
        _write_shard_costs(texts, models, shard_index, costs_dir)

    # When costs are concatenated in shard order, the partitions of each model are contiguous.
    partition_languages = [language for shard in models.shards for language in shard]
    starts = F.lit(
        [partition_languages.index(language) + 1 for language in models.languages]
    )
    counts = F.lit(
        [partition_languages.count(language) for language in models.languages]
    )

    def sum_partial_costs(start: Column, count: Column) -> Column:
        return F.aggregate(
            F.slice("parts", start, count), F.lit(0.0), lambda acc, x: acc + x
        )

    costs = F.col("costs")
    shard_costs = F.sort_array(F.collect_list(F.struct("shard", "costs")))
    totals = (
        texts.sparkSession.read.parquet(costs_dir)
        .dropDuplicates(["key", "shard"])
        .groupBy("key", "characters")
        .agg(F.flatten(shard_costs["costs"]).alias("parts"))
        .withColumn("costs", F.zip_with(starts, counts, sum_partial_costs))
        .withColumn("bits", F.array_min(costs))
        .where(F.col("characters") > 0)
    )
    min_bits = F.col("bits")
    best_language = F.lit(models.languages)[F.array_position(costs, min_bits) - 1]
    normalizer = F.aggregate(
        costs, F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    prediction = F.struct(
        best_language.alias("lang"),
        "bits",
        (1 / normalizer).alias("score"),
        "characters",
        "costs",
    )
    return totals.select("key", prediction.alias("fit"))


def _with_language_match(
    df: DataFrame, models: LanguageModels, text_col: str
) -> tuple[DataFrame, Column]:
    """Add the prediction as a uniquely named column and return the DataFrame and that column."""
    spark = df.sparkSession
    prediction_col = f"fit_{uuid.uuid4().hex}"
    if models.table is None:
        return df.withColumn(
            prediction_col, _best_language_match(spark, models, text_col)
        ), F.col(prediction_col)
    join_key = f"{prediction_col}_key"
    digest = F.unhex(F.sha2(sanitize_utf8(text_col), 256))
    texts = df.select(digest.alias("key"), sanitize_utf8(text_col).alias("text"))
    predictions = materialize_with_cleanup(
        spark,
        lambda: _match_languages_sharded(texts, models).toDF(join_key, prediction_col),
    )
    joined = join_by_id(
        df.withColumn(join_key, digest), Lookup.of(predictions), join_key, "left"
    ).drop(join_key)
    defaults = {
        "lang": None,
        "bits": None,
        "score": 0.0,
        "characters": 0,
        "costs": None,
    }
    default_prediction = F.struct(
        *(F.lit(value).alias(field_name) for field_name, value in defaults.items())
    )
    return joined.withColumn(
        prediction_col, F.coalesce(prediction_col, default_prediction)
    ), F.col(prediction_col)


def _smoothed_cross_entropy(prediction: Column) -> Column:
    return prediction["bits"] / (prediction["characters"] + _GRACE_CHARACTERS)


def _is_rejected(prediction: Column, models: LanguageModels) -> Column:
    thresholds = F.create_map(
        *(F.lit(item) for pair in models.limits.items() for item in pair)
    )
    exceeds_threshold = (
        _smoothed_cross_entropy(prediction)
        > thresholds.cast("map<string,double>")[prediction["lang"]]
    )
    return F.coalesce(exceeds_threshold, prediction["characters"] == 0)


def _entropy_histogram(holdout: DataFrame, models: LanguageModels) -> DataFrame:
    """Count texts by `lang`, `model`, whether that model is the best match (`closest`), and
    smoothed cross-entropy (`level`), rounded up to a hundredth of a bit."""
    scored, prediction_column = _with_language_match(holdout, models, "text")
    predictions = scored.select("lang", prediction_column.alias("fit"))
    prediction = F.col("fit")
    model = F.lit(models.languages)[F.col("pos")]
    return (
        # Duplicate texts have identical predictions and are counted once.
        materialize(predictions.distinct())
        .where(prediction["lang"].isNotNull())
        .select("lang", "fit", F.posexplode(prediction["costs"]).alias("pos", "bits"))
        .groupBy(
            "lang",
            model.alias("model"),
            (model == prediction["lang"]).alias("closest"),
            (
                F.ceil(
                    _smoothed_cross_entropy(prediction.withField("bits", F.col("bits")))
                    * 100
                )
                / 100
            ).alias("level"),
        )
        .count()
    )


def _median_entropies(histogram: DataFrame) -> dict[str, dict[str, float]]:
    """Return the median cross-entropy of each language's texts, keyed by model then language."""
    medians = defaultdict(dict)
    median = F.percentile("level", 0.5, F.col("count"))
    for model, language, entropy in (
        histogram.groupBy("model", "lang").agg(median).collect()
    ):
        medians[model][language] = entropy
    return medians


def _compute_rejection_thresholds(
    holdout: DataFrame, calibration_models: LanguageModels, training: TrainingConfig
) -> dict[str, float]:
    """Calibrate each language's rejection threshold on the held-out texts.

    For each model, the other labelled languages serve as out-of-distribution samples. The margin
    extends to the geometric midpoint between the model's language and the nearest of them, since
    the spread of cross-entropy is proportional to its magnitude. Languages in another script, or
    that the model cannot distinguish from its own, are uninformative and excluded. If none remain,
    the model's own texts scored with unigrams only are used as a fallback.
    """
    if not calibration_models.languages:
        return {}
    histogram = _entropy_histogram(holdout, calibration_models)
    medians = _median_entropies(histogram)
    get_unigram_medians = cache(
        lambda: _median_entropies(
            _entropy_histogram(holdout, replace(calibration_models, order=1))
        )
    )
    true_positive_bins = (
        histogram.where("closest AND model = lang").toArrow().to_pandas()
    )
    thresholds = {}
    for language, bins in true_positive_bins.groupby("lang"):
        quantiles = [0.5, 1 - training.false_rejections]
        median, upper_quantile = np.quantile(
            bins["level"], quantiles, weights=bins["count"], method="inverted_cdf"
        )
        other_entropies = [
            entropy
            for other_language, entropy in medians[language].items()
            if other_language != language
            and upper_quantile < entropy < -np.log2(_UNSEEN_LETTER_PROB)
        ]
        reference_entropy = (
            min(other_entropies)
            if other_entropies
            else get_unigram_medians()[language][language]
        )
        margin = min(np.sqrt(reference_entropy / median), training.max_margin)
        thresholds[language] = float(max(upper_quantile, margin * median))
    return thresholds


def train_language_models(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModels:
    """Train a model and calibrate a rejection threshold for each label.

    Rows with no label or no letters are ignored, and duplicate rows are counted each time. A
    language with too few texts for a holdout rejects nothing. Empty input produces no models.
    """
    samples = labelled.dropna(subset=[label_col, text_col]).select(
        sanitize_utf8(label_col).alias("lang"),
        sanitize_utf8(text_col).alias("text"),
        (F.crc32(text_col) % _CALIBRATION_FOLDS == 0).alias("held_back"),
    )
    spark = samples.sparkSession
    set_default_arrow_batch_size(spark)
    path = new_scratch_path(spark, "models")
    with scratch_scope(spark):
        counts = materialize(_count_ngrams(samples, training.order))
        entries = materialize(_compute_discounted_probabilities(counts, training))
        calibration_models, final_models = (
            _build_models(entries.where(predicate), training)
            for predicate in ("trial", "NOT trial")
        )
        thresholds = _compute_rejection_thresholds(
            samples.where("held_back"), calibration_models, training
        )
        table = (
            None
            if final_models.table is None
            else materialize(final_models.table, path)
        )
    return replace(final_models, limits=thresholds, table=table)


def identify_language(
    df: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, `cross_entropy` and `rejected`.

    Each row is scored on its full text alone, so duplicate rows are preserved and empty input
    returns no rows. Ties are broken by language name. A rejected text still reports its closest
    language. A text that is null or has no letters is `und` with score 0 and is rejected. If there
    are no models, every text is `und`, but those with letters are not rejected. Existing columns
    with these four names are overwritten.
    """
    scored, prediction = _with_language_match(df, models, text_col)
    return scored.withColumns(
        {
            "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
            "score": prediction["score"],
            "cross_entropy": F.try_divide(prediction["bits"], prediction["characters"]),
            "rejected": _is_rejected(prediction, models),
        }
    ).drop(prediction)


def drop_rejected(
    df: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Drop the rows that `identify_language` rejects, leaving the columns unchanged."""
    scored, prediction = _with_language_match(df, models, text_col)
    return scored.where(~_is_rejected(prediction, models)).drop(prediction)
