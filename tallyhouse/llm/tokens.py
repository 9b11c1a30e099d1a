"""Count byte-pair encoding (BPE) tokens with vectorised, rank-ordered merges.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each iteration merges
the lowest-ranked pair of every pre-token at once. Pre-tokens with no merges left are removed and
their symbol count is recorded. The `tokenizers` package is used only for normalisation and
pre-tokenisation, so that character classes follow its Unicode tables.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import (
    flatten_lists,
    lookup_sorted,
    lengths_to_offsets,
    row_sums,
    slice_by_bytes,
)
from tallyhouse.llm.corpus import sanitize_utf8

_NO_MERGE = np.iinfo(np.int32).max
_TEXT_BATCH_BYTES = 32 << 20
_PIECE_BATCH_BYTES = 256 << 10


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _load_vocabulary(path: str) -> dict:
    """Load the `_TokenCounter` constructor arguments from a `tokenizers` JSON file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or any(model.get(option) for option in unsupported_options)
        or any(token[flag] for token in added_tokens for flag in unsupported_flags)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

    token_ids = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(token_ids[a], token_ids[b], token_ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    left, right, merged = merges.T
    # Merging all occurrences of a pair at once is valid only if it creates no lower-ranked pair.
    ranks = np.arange(len(merges))
    creation_ranks = np.full(max(token_ids.values()) + 1, -1)
    np.maximum.at(creation_ranks, merged, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
        raise ValueError(f"{path} uses a symbol before the merge that makes it")

    alphabet = ByteLevel.alphabet()
    byte_symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
    for char in alphabet:
        byte_symbols[:, ord(char)] = token_ids[char], token_ids[char + suffix]
    keys = _pair_keys(left, right)
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return {
        "splitter": json.dumps(config | {"model": model | {"vocab": {}, "merges": []}}),
        "specials": "|".join(map(re.escape, special_tokens)),
        "byte_symbols": byte_symbols,
        "pairs": np.sort(keys),
        "ranks": np.argsort(keys).astype(np.int32),
        "merged": merged,
    }


class _TokenCounter:
    """BPE token counter. `ranks` aligns with the sorted `pairs`; `merged` maps rank to symbol."""

    def __init__(self, splitter, specials, byte_symbols, pairs, ranks, merged) -> None:
        self._specials = specials
        self._byte_symbols = byte_symbols
        self._pairs = pairs
        self._ranks = ranks
        self._merged = merged
        tokenizer = Tokenizer.from_str(splitter)
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_space = self._pre_tokens("a b \t\n\v\f\rc") == ["a", "b", "c"]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, splitting on special tokens, which count as one token each."""
        texts = texts.fill_null("")
        if not self._specials:
            return self._count_stretches(texts)
        segments, segments_per_text = flatten_lists(
            pc.split_pattern_regex(texts, self._specials)
        )
        return (
            row_sums(self._count_stretches(segments), segments_per_text)
            + segments_per_text
            - 1
        )

    def _pre_tokens(self, piece: str) -> list[str]:
        return [token for token, _ in self._split(self._normalize(piece))]

    def _count_stretches(self, segments: pa.Array) -> np.ndarray:
        """Count tokens per segment, deduplicating words first if whitespace is only a delimiter."""
        pieces = segments
        pieces_per_segment = np.ones(len(segments), np.int64)
        if self._drops_space:
            pieces, pieces_per_segment = flatten_lists(
                pc.ascii_split_whitespace(segments)
            )
        pieces = pieces.dictionary_encode()
        counts = np.zeros(len(pieces.dictionary), np.int64)
        for chunk in slice_by_bytes(pieces.dictionary, _PIECE_BATCH_BYTES):
            pre_tokenized = map(self._pre_tokens, pieces.dictionary[chunk].to_pylist())
            tokens, tokens_per_piece = flatten_lists(
                pa.array(pre_tokenized, pa.list_(pa.string()))
            )
            tokens = tokens.dictionary_encode()
            symbol_counts = self._surviving_symbols(tokens.dictionary)
            counts[chunk] = row_sums(
                symbol_counts[tokens.indices.to_numpy()], tokens_per_piece
            )
        return row_sums(counts[pieces.indices.to_numpy()], pieces_per_segment)

    def _pair_ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        keys = _pair_keys(symbols[positions], symbols.take(positions + 1, mode="clip"))
        return np.where(
            is_last[positions],
            _NO_MERGE,
            lookup_sorted(self._pairs, self._ranks, keys, _NO_MERGE),
        )

    def _surviving_symbols(self, tokens: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(tokens).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            "".join(tokens.to_pylist()).encode("utf-16-le"), np.uint16
        )
        is_last = np.zeros(len(code_points), bool)
        is_last[lengths_to_offsets(lengths)[1:] - 1] = True
        symbols = self._byte_symbols[is_last.astype(np.intp), code_points]
        ranks = self._pair_ranks(symbols, is_last, np.arange(len(symbols)))

        symbol_counts = np.zeros(len(tokens), np.int64)
        active = np.arange(len(tokens))
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_MERGE
            symbol_counts[active] = lengths
            keep_mask = np.repeat(can_merge, lengths)
            pos = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep_mask)
            )
            symbols[pos], is_last[pos], keep_mask[pos + 1] = (
                self._merged[ranks[pos]],
                is_last[pos + 1],
                False,
            )

            # Only the pairs adjacent to a merged symbol need a new rank lookup.
            ranks[pos] = ranks[np.maximum(pos - 1, 0)] = -1
            symbols = symbols[keep_mask]
            is_last = is_last[keep_mask]
            ranks = ranks[keep_mask]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._pair_ranks(symbols, is_last, stale)
            merge_counts = np.diff(np.searchsorted(pos, starts), append=len(pos))
            active = active[can_merge]
            lengths = (lengths - merge_counts)[can_merge]
        return symbol_counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in "aaaa"), from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def count_tokens(
    df: DataFrame, vocabulary_file: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each text, using a byte-level BPE `tokenizers` file.

    No special tokens are added, and there is no truncation or padding. A special token in the text
    counts as one, and null or empty text counts as zero. Rows are processed independently without
    a shuffle, so duplicates are preserved and empty input gives empty output. An existing
    `n_tokens` column is replaced. Only the driver reads the file; its fixed-size merge table is
    broadcast.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(
        _load_vocabulary(vocabulary_file)
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(**vocabulary.value)
        for texts in batches:
            counts = [
                counter.count(texts[chunk])
                for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return df.withColumn("n_tokens", count_tokens_udf(sanitize_utf8(text_col)))
