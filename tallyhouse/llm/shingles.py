"""Executor-side helpers for the Jaccard join: shingling, segment signatures and set comparison.

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer
words than the shingle width yields a single shingle containing all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    row_sums,
    lengths_to_row_indices,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENTS_PER_DIFFERENCE = 1.25
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, in `percent`, for two sets of `width`-word shingles to match.

    Set sizes are grouped into bands by bit length, and a pair is compared in the band of its
    smaller set.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size can have a match."""
        min_match_size = -(-size * self.percent // 100)
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def max_difference(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference between a set and any match in this band."""
        band_max = (1 << band) - 1
        slack = 100 - self.percent
        if size <= band_max:
            return size * slack // self.percent
        return (size + band_max) * slack // (100 + self.percent)

    def segment_count(self, band: int) -> int:
        """Return the number of segments for a band.

        This exceeds any matching pair's difference count, so a set can skip its frequent segments.
        """
        return (
            int(_SEGMENTS_PER_DIFFERENCE * self.max_difference((1 << band) - 1, band))
            + 4
        )


def _encode_shingles(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, a word id array per shingle position, and shingle counts per text.

    Word ids start at 1, and 0 pads the shingle of a short text.
    """
    tokens, token_counts = flatten_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.dictionary_encode()
    lengths = row_sums(is_word, token_counts)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    pad_positions = np.repeat(lengths_to_offsets(lengths)[1:], width)
    padded = np.insert(words.indices.to_numpy()[is_word] + 1, pad_positions, 0)
    shifts = lengths_to_offsets(lengths + width - counts)[:-1]
    starts = np.arange(counts.sum()) + np.repeat(shifts, counts)
    return (
        words.dictionary,
        [padded[starts + offset] for offset in range(width)],
        counts,
    )


def hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words, columns, counts = _encode_shingles(texts, width)
    digests = map(
        xxhash.xxh3_64_intdigest, words.cast(pa.large_binary()).to_numpy(False)
    )
    word_hashes = np.array([0, *digests], np.uint64)
    hashes = np.zeros(counts.sum(), np.uint64)
    for column in columns:
        hashes = (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER + word_hashes[
            column
        ]
    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
        yield np.concatenate(
            (text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]])
        )


def segment_signatures(
    hashes: np.ndarray, band: int, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the hash space into `num_segments` ranges and return each subset's signature and size.

    A signature is the sum of the subset's hashes plus a per-segment salt. Subtracting one hash
    gives the signature of the subset without that shingle.
    """
    segment_ids = np.arange(num_segments, dtype=np.uint64)
    bounds = np.append(
        np.searchsorted(hashes, segment_ids * np.uint64(2**64 // num_segments)),
        len(hashes),
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    salts = (segment_ids + np.uint64(band << 40)) * _HASH_MULTIPLIER
    return (
        prefix_sums[bounds[1:]] - prefix_sums[bounds[:-1]] + salts,
        bounds[1:] - bounds[:-1],
    )


def _exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle id, text index) pairs sorted by shingle. Ids are collision-free."""
    _, (shingle_ids, *rest), counts = _encode_shingles(texts, width)
    for column in rest:
        pairs = pa.array(shingle_ids.astype(np.int64) << 32 | column)
        shingle_ids = pairs.dictionary_encode().indices.to_numpy()
    postings = np.sort(
        shingle_ids.astype(np.int64) << 32 | lengths_to_row_indices(counts)
    )
    postings = postings[np.diff(postings, prepend=-1) > 0]
    return postings >> 32, postings & 0xFFFFFFFF


def links_between(
    texts: pa.Array, split: int, similarity: JaccardThreshold
) -> np.ndarray:
    """Return a boolean matrix of matches between the first `split` texts and the rest.

    Every text must contain at least one word.
    """
    shingles, rows = _exact_shingle_sets(texts, similarity.width)
    sizes = np.bincount(rows, minlength=len(texts))
    left_counts = np.bincount(shingles, rows < split)
    is_shared = (left_counts > 0) & (left_counts < np.bincount(shingles))
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    rows = rows[is_shared[shingles]]
    num_columns = int(is_shared.sum())

    intersection = np.zeros((split, len(texts) - split), np.int64)
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(texts), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersection += (incidence[:split] @ incidence[split:].T).astype(np.int64)
    union = sizes[:split, None] + sizes[split:] - intersection
    return 100 * intersection >= similarity.percent * union


def label_bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node (rows, then columns) with the lowest index in its connected component."""
    left, right = np.nonzero(adjacency)
    right = right + len(adjacency)
    labels = np.arange(sum(adjacency.shape))
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        labels = labels[labels]
    return labels
