"""Match user-defined pieces, such as sentinel tokens, which are never normalised or merged."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lookup_sorted
from tallyhouse.llm.piece_model import USER_DEFINED, PieceModel

# No trie transition leads back to the root, so `_ROOT` also marks a missing transition.
_ROOT, _NO_PIECE = 0, -1


class Matches(NamedTuple):
    """Piece `ids[i]` covers the characters from `firsts[i]` up to `stops[i]`."""

    firsts: np.ndarray
    stops: np.ndarray
    ids: np.ndarray


def leftmost_scan_mask(
    starts: np.ndarray, stops: np.ndarray, num_chars: int
) -> np.ndarray:
    """Return a mask of the positions visited by a left-to-right scan that skips past each match."""
    visited, last_stop = np.ones(num_chars, bool), 0
    is_multichar = stops - starts > 1
    for start, stop in zip(starts[is_multichar].tolist(), stops[is_multichar].tolist()):
        if start >= last_stop:
            visited[start + 1 : stop], last_stop = False, stop
    return visited


class ReservedPieceMatcher:
    def __init__(self, model: PieceModel) -> None:
        children, terminal_ids = {}, {}
        for id in np.flatnonzero(np.equal(model["kinds"], USER_DEFINED)):
            node = _ROOT
            for char in model["texts"][id]:
                node = children.setdefault(node << 32 | ord(char), len(children) + 1)
            terminal_ids[node] = id
        self._steps = np.sort(np.fromiter(children, np.int64))
        self._children = np.fromiter(map(children.get, self._steps.tolist()), np.int64)
        self._ids = np.array(
            [terminal_ids.get(node, _NO_PIECE) for node in range(len(children) + 1)]
        )
        self._initials = self._steps[self._steps >> 32 == _ROOT]

    def longest(self, code_points: np.ndarray, bounds: np.ndarray) -> Matches:
        """Return the longest match at each position of the texts delimited by `bounds`.

        Matches may overlap.
        """
        starts = np.flatnonzero(np.isin(code_points, self._initials))
        text_ends = bounds[np.searchsorted(bounds, starts, "right")]
        stops = starts.copy()
        ids = np.full(len(starts), _NO_PIECE)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), _ROOT)
        positions = starts
        while len(active):
            nodes = lookup_sorted(
                self._steps, self._children, nodes << 32 | code_points[positions], _ROOT
            )
            positions = positions + 1
            is_match = self._ids[nodes] != _NO_PIECE
            stops[active[is_match]], ids[active[is_match]] = (
                positions[is_match],
                self._ids[nodes[is_match]],
            )
            can_extend = (nodes != _ROOT) & (positions < text_ends[active])
            active = active[can_extend]
            nodes = nodes[can_extend]
            positions = positions[can_extend]
        return Matches(*(column[ids != _NO_PIECE] for column in (starts, stops, ids)))

    def taken(self, code_points: np.ndarray, bounds: np.ndarray) -> Matches:
        """Return the non-overlapping, leftmost-longest matches."""
        matches = self.longest(code_points, bounds)
        is_selected = leftmost_scan_mask(
            matches.firsts, matches.stops, len(code_points)
        )[matches.firsts]
        return Matches(*(column[is_selected] for column in matches))
