"""Apply byte-pair encoding (BPE) merges to normalised text.

Adjacent symbols are merged one pair at a time, highest score first, with ties going to the leftmost
pair. Texts are split into chunks between characters that are never adjacent in any piece, since no
merge can cross there, and each distinct chunk is merged once. User-defined pieces stay intact and
are never merged.
"""

from __future__ import annotations

import heapq
import sys

import numpy as np

from tallyhouse.llm.alignment import to_code_points
from tallyhouse.llm.batches import (
    get_byte_buffer,
    to_binary_array,
    lookup_sorted,
    expand_ranges,
)
from tallyhouse.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from tallyhouse.llm.reserved_pieces import ReservedPieceMatcher

# Sentinel for a character merged into the preceding piece, or for a pair with no merge.
_NONE = -1
_PAIR_BITS = 22
# Vectorised merging is quadratic in the chunk length, so longer chunks use a heap.
_SHORT_CHUNK_LENGTH = 48


def _hash_adjacent_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points."""
    hashes = (code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:]) * np.uint32(
        0x85EBCA6B
    )
    return hashes >> (32 - _PAIR_BITS)


class BpeMerger:
    def __init__(self, model: PieceModel) -> None:
        vocab = {
            text: id
            for id, text in enumerate(model["texts"])
            if model["kinds"][id] == NORMAL
        }
        chars = [text for text in vocab if len(text) == 1]
        self._letter_ids = np.full(
            sys.maxunicode + 1, model["kinds"].index(UNKNOWN), np.int32
        )
        self._letter_ids[to_code_points("".join(chars))] = [
            vocab[char] for char in chars
        ]

        self._merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: id
            for text, id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self._pairs = np.sort(np.fromiter(self._merges, np.int64))
        self._merged = np.fromiter(
            map(self._merges.get, self._pairs.tolist()), np.int32
        )
        self._scores = np.array([*model["scores"], -np.inf], np.float32)
        self._reserved = ReservedPieceMatcher(model)

        # Hash collisions are harmless: they only make a chunk longer than necessary.
        self._bridged = np.zeros(1 << _PAIR_BITS, bool)
        boundaries = np.cumsum([len(text) for text in vocab])[:-1] - 1
        self._bridged[
            np.delete(_hash_adjacent_pairs(to_code_points("".join(vocab))), boundaries)
        ] = True

    def merge(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and start positions for the texts delimited by `bounds`."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._bridged[_hash_adjacent_pairs(code_points)]
        reserved = self._reserved.taken(code_points, bounds)
        is_boundary[bounds] = is_boundary[reserved.firsts] = is_boundary[
            reserved.stops
        ] = True
        chunks = to_binary_array(
            code_points, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        data, offsets = get_byte_buffer(chunks.dictionary)
        starts = offsets[:-1] // code_points.itemsize
        lengths = np.diff(offsets) // code_points.itemsize

        symbols = self._letter_ids[data.view(code_points.dtype)]
        is_long = lengths > _SHORT_CHUNK_LENGTH
        self._merge_short(symbols, starts, lengths)
        for start, stop in zip(starts[is_long], (starts + lengths)[is_long]):
            symbols[start:stop] = self._merged_long(symbols[start:stop].tolist())
        chunk_indices = chunks.indices.to_numpy()
        symbols = symbols[expand_ranges(starts[chunk_indices], lengths[chunk_indices])]
        symbols[expand_ranges(reserved.firsts, reserved.stops - reserved.firsts)] = (
            _NONE
        )
        symbols[reserved.firsts] = reserved.ids
        piece_starts = np.flatnonzero(symbols != _NONE)
        return symbols[piece_starts], piece_starts

    def _pieces_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return lookup_sorted(
            self._pairs, self._merged, left.astype(np.int64) << 32 | right, _NONE
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short chunks in place, batched by length from longest to shortest.

        Each row of `positions` indexes one chunk's symbols. A merge moves it to the next batch.
        """
        candidates = self._pieces_of(symbols, np.roll(symbols, -1))
        positions = np.empty((0, _SHORT_CHUNK_LENGTH), np.int64)
        for width in range(_SHORT_CHUNK_LENGTH, 1, -1):
            positions = np.vstack(
                (positions, starts[lengths == width, None] + np.arange(width))
            )
            best = self._scores[candidates[positions[:, :-1]]].argmax(axis=1)
            can_merge = candidates[positions[np.arange(len(positions)), best]] != _NONE
            flat = positions[can_merge].ravel()
            merge_idx = np.arange(0, len(flat), width) + best[can_merge]
            # At row edges this updates the candidate of a row's last symbol, which is never read.
            before, left, right, after = (
                flat.take(merge_idx + n, mode="wrap") for n in range(-1, 3)
            )
            symbols[left], symbols[right] = candidates[left], _NONE
            candidates[left] = self._pieces_of(symbols[left], symbols[after])
            candidates[before] = self._pieces_of(symbols[before], symbols[left])
            positions = np.delete(flat, merge_idx + 1).reshape(-1, width - 1)

    def _merged_long(self, symbols: list[int]) -> list[int]:
        size, heap = len(symbols), []
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := next_idx[left]) < size:
                if (
                    piece := self._merges.get(symbols[left] << 32 | symbols[right])
                ) is not None:
                    cost = -self._scores.item(piece)
                    heapq.heappush(heap, (cost, left, next_idx[right], piece))

        for left in range(size):
            push_candidate(left)
        while heap:
            _, left, stop, piece = heapq.heappop(heap)
            right = next_idx[left]
            if symbols[left] != _NONE and right < stop and next_idx[right] == stop:
                symbols[left], symbols[right] = piece, _NONE
                next_idx[left], prev_idx[stop] = stop, left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols
