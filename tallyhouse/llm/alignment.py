"""Batched SentencePiece normalisation that tracks the source byte offset of each character.

A model's compiled character map is a double-array trie over UTF-8, followed by the replacements.
Trie traversal is vectorised over all characters in the batch. The longest matching rule is applied
from left to right, and characters that match no rule are left unchanged. User-defined pieces are
also left unchanged and take precedence over all rules.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    lengths_to_row_indices,
)
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.reserved_pieces import ReservedPieceMatcher, leftmost_scan_mask

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE, _MARK = ord(" "), ord(SPACE_MARK)

# Trie unit bit masks: value flag, byte label, end-of-rule flag, and flag for an offset in blocks.
_IS_VALUE = 1 << 31
_BYTE = 0xFF
_ENDS_RULE = 1 << 8
_WIDE = 1 << 9


class AlignedTexts(NamedTuple):
    """The concatenated code points of a batch of texts. Text i starts at `bounds[i]`.

    `origins` holds, for each code point, the source byte offset of the match that produced it.
    `ends` holds, for each text, the source byte offset at which its last character ends.
    """

    points: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray

    def keeping(self, mask: np.ndarray) -> AlignedTexts:
        bounds = lengths_to_offsets(mask)[self.bounds]
        return AlignedTexts(self.points[mask], self.origins[mask], bounds, self.ends)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their starting byte offsets."""
    return to_code_points(str(data, "utf-8")), np.flatnonzero(data & 0xC0 != 0x80)


def _child_offsets(units: np.ndarray) -> np.ndarray:
    return units >> 10 << np.where(units & _WIDE, 8, 0)


class Normalizer:
    def __init__(self, model: PieceModel) -> None:
        self._adds_space = model["adds_space"]
        self._trims_spaces = model["trims_spaces"]
        self._reserved = ReservedPieceMatcher(model)
        char_map = model["character_map"]
        trie_end = 4 + int.from_bytes(char_map[:4], "little")
        trie = np.frombuffer(char_map[4:trie_end], "<u4").astype(np.int64)
        # Use a root node with no children if the model has no rules.
        self._trie = trie if len(trie) else np.array([0, *[_IS_VALUE] * _BYTE])
        self._outputs, self._output_starts = _decode_utf8(
            np.frombuffer(char_map[trie_end:], "u1")
        )
        self._output_ends = np.flatnonzero(self._outputs == 0)
        self._root = _child_offsets(self._trie[0])
        all_bytes = np.arange(_BYTE + 1)
        self._opens_rule = (
            self._trie[self._root ^ all_bytes] & (_IS_VALUE | _BYTE) == all_bytes
        )

    def normalize(self, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        """Normalise the texts delimited by `offsets` in `data`, which must be valid UTF-8."""
        texts, scan_starts, non_space_starts = self._mapped(data, offsets)
        if self._trims_spaces:
            texts = _remove_extra_spaces(texts)
            scan_starts = non_space_starts
        if self._adds_space:
            text_starts = np.append(scan_starts, len(data))[
                np.searchsorted(scan_starts, offsets[:-1])
            ]
            texts = _add_leading_space(texts, text_starts, text_starts < offsets[1:])
        texts = texts._replace(
            points=np.where(texts.points == _SPACE, _MARK, texts.points)
        )
        return _strip_trailing_space_marks(texts) if self._trims_spaces else texts

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each start's longest match length in bytes (0 if none) and replacement offset."""
        match_lengths, output_offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._root)
        depth = 0
        while len(active):
            byte = data[starts[active] + depth]
            depth = depth + 1
            units = self._trie[nodes ^ byte]
            has_child = units & (_IS_VALUE | _BYTE) == byte
            nodes ^= byte ^ _child_offsets(units)
            is_terminal = has_child & (units & _ENDS_RULE != 0)
            match_lengths[active[is_terminal]] = depth
            output_offsets[active[is_terminal]] = (
                self._trie[nodes[is_terminal]] & ~_IS_VALUE
            )
            can_advance = has_child & (starts[active] + depth < limits[active])
            active = active[can_advance]
            nodes = nodes[can_advance]
        return match_lengths, output_offsets

    def _mapped(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[AlignedTexts, np.ndarray, np.ndarray]:
        """Apply the character map.

        Returns the mapped texts, the byte offsets visited by the scan, and the subset of those
        offsets whose output is not a single space.
        """
        points, starts = _decode_utf8(data)
        bounds = np.searchsorted(starts, offsets)
        candidates = np.flatnonzero(self._opens_rule[data[starts]])
        limits = offsets[np.searchsorted(bounds, candidates, "right")]
        sizes, output_offsets = self._longest_rules(data, starts[candidates], limits)
        reserved = self._reserved.longest(points, bounds)
        if not sizes.any() and not len(reserved.ids):
            return (
                AlignedTexts(points, starts, bounds, offsets[1:]),
                starts,
                starts[points != _SPACE],
            )

        matched, sizes, output_offsets = (
            candidates[sizes > 0],
            sizes[sizes > 0],
            output_offsets[sizes > 0],
        )
        stops = np.arange(len(points)) + 1
        stops[matched] = np.searchsorted(starts, starts[matched] + sizes)
        stops[reserved.firsts] = reserved.stops
        visited = leftmost_scan_mask(np.arange(len(points)), stops, len(points))
        output_idx = np.searchsorted(self._output_starts, output_offsets)
        # Each character maps to a slice of this pool: either itself or its rule's replacement.
        pool = np.concatenate((points, self._outputs))
        pool_starts = np.arange(len(points))
        lengths = np.ones(len(points), np.int64)
        pool_starts[matched] = len(points) + output_idx
        lengths[matched] = (
            self._output_ends[np.searchsorted(self._output_ends, output_idx)]
            - output_idx
        )
        pool_starts[reserved.firsts], lengths[reserved.firsts] = (
            reserved.firsts,
            reserved.stops - reserved.firsts,
        )
        lengths *= visited
        mapped = pool[expand_ranges(pool_starts, lengths)]
        origins = np.repeat(starts, lengths)
        texts = AlignedTexts(
            mapped, origins, lengths_to_offsets(lengths)[bounds], offsets[1:]
        )
        is_single_space = (lengths == 1) & (pool[pool_starts] == _SPACE)
        return texts, starts[visited], starts[visited & ~is_single_space]


def _remove_extra_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Drop leading spaces and spaces that continue a run started by an earlier match."""
    is_space = texts.points == _SPACE
    indices = np.arange(len(texts.points))
    last_non_space_end = np.maximum.accumulate(np.where(is_space, 0, indices + 1))
    run_start = np.minimum(last_non_space_end, indices)
    is_leading = (
        run_start <= texts.bounds[lengths_to_row_indices(np.diff(texts.bounds))]
    )
    return texts.keeping(
        ~(is_space & (is_leading | (texts.origins[run_start] != texts.origins)))
    )


def _add_leading_space(
    texts: AlignedTexts, origins: np.ndarray, needs_space: np.ndarray
) -> AlignedTexts:
    indices = texts.bounds[:-1][needs_space]
    return AlignedTexts(
        np.insert(texts.points, indices, _SPACE),
        np.insert(texts.origins, indices, origins[needs_space]),
        texts.bounds + lengths_to_offsets(needs_space),
        texts.ends,
    )


def _strip_trailing_space_marks(texts: AlignedTexts) -> AlignedTexts:
    starts = texts.bounds[:-1]
    stops = texts.bounds[1:]
    non_mark_ends = np.append(0, np.flatnonzero(texts.points != _MARK) + 1)
    new_stops = np.maximum(
        non_mark_ends[np.searchsorted(non_mark_ends, stops, "right") - 1], starts
    )
    ends = np.where(
        new_stops < stops, np.append(texts.origins, 0)[new_stops], texts.ends
    )
    keep_mask = np.arange(len(texts.points)) < np.repeat(new_stops, stops - starts)
    return texts.keeping(keep_mask)._replace(ends=ends)
