"""SentencePiece encoding and decoding, with byte offsets into the original text.

Each task normalises a batch of texts, tracks their alignment and merges the characters into pieces.
The alignment then maps each piece's start position back to a byte offset in the text as it was
before normalisation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.alignment import SPACE_MARK, Normalizer
from tallyhouse.llm.batches import (
    get_byte_buffer,
    to_binary_array,
    flatten_lists,
    lengths_to_offsets,
    expand_ranges,
    slice_by_bytes,
)
from tallyhouse.llm.corpus import set_default_arrow_batch_size, sanitize_utf8
from tallyhouse.llm.piece_merges import BpeMerger
from tallyhouse.llm.piece_model import BYTE, CONTROL, UNKNOWN, PieceModel, read_model

_TEXT_BATCH_BYTES = 1 << 20


def _parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece such as `<0x0A>`."""
    return int(piece[1:-1], 16)


def _to_int_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(np.int32, copy=False)
    )


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._normalizer = Normalizer(model)
        self._merger = BpeMerger(model)
        self._unknown = model["kinds"].index(UNKNOWN)
        self._byte_fallback = model["byte_fallback"]
        byte_ids = (id for id, kind in enumerate(model["kinds"]) if kind == BYTE)
        self._byte_ids = np.array(
            sorted(byte_ids, key=lambda id: _parse_byte_piece(model["texts"][id]))
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = get_byte_buffer(texts.fill_null(""))
        normalized = self._normalizer.normalize(data, offsets)
        ids, starts = self._merger.merge(normalized.points, normalized.bounds)
        is_unknown = ids == self._unknown
        if self._byte_fallback:
            ids, starts = self._spelled_out(
                ids, starts, is_unknown, normalized.points[starts[is_unknown]]
            )
        else:
            is_repeated_unknown = (
                is_unknown
                & np.roll(is_unknown, 1)
                & ~np.isin(starts, normalized.bounds)
            )
            ids = ids[~is_repeated_unknown]
            starts = starts[~is_repeated_unknown]

        bounds = np.searchsorted(starts, normalized.bounds)
        piece_offsets = np.insert(
            normalized.origins[starts], bounds[1:], normalized.ends
        )
        piece_offsets -= np.repeat(offsets[:-1], np.diff(bounds) + 1)
        columns = _to_int_list_array(ids, bounds), _to_int_list_array(
            piece_offsets, bounds + np.arange(len(bounds))
        )
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])

    def _spelled_out(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        is_unknown: np.ndarray,
        code_points: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each unknown character with byte fallback pieces that share its start offset."""
        utf8_bytes = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
        repeats = np.ones(len(ids), np.int64)
        repeats[is_unknown] = np.diff(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), append=len(utf8_bytes)
        )
        ids = np.repeat(ids, repeats)
        ids[np.repeat(is_unknown, repeats)] = self._byte_ids[utf8_bytes]
        return ids, np.repeat(starts, repeats)


class _Decoder:
    """Decode piece ids using a lookup table of surface forms.

    The table holds every piece's regular form, then every start-of-text form, then U+FFFD.
    """

    def __init__(self, model: PieceModel) -> None:
        def get_surface_form(text: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([_parse_byte_piece(text)])
            special_forms = {CONTROL: b"", UNKNOWN: model["unknown_surface"]}
            return special_forms.get(kind, text.replace(SPACE_MARK, " ").encode())

        pieces = list(zip(model["texts"], model["kinds"]))
        prefix = SPACE_MARK if model["adds_space"] or model["trims_spaces"] else ""
        regular = [get_surface_form(text, kind) for text, kind in pieces]
        leading = [
            get_surface_form(text.removeprefix(prefix), kind) for text, kind in pieces
        ]
        self._surfaces = pa.array([*regular, *leading, "�".encode()], pa.large_binary())
        self._is_byte = np.equal(model["kinds"], BYTE)
        self._shows = np.fromiter(
            map(bool, leading if model["trims_spaces"] else regular), bool
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        values, lengths = flatten_lists(id_lists)
        ids = values.fill_null(-1).to_numpy()
        bounds = lengths_to_offsets(lengths)
        vocab_size = len(self._shows)
        invalid_id_positions = np.flatnonzero((ids < 0) | (ids >= vocab_size))
        undecodable = np.diff(np.searchsorted(invalid_id_positions, bounds)) > 0
        ids = ids.clip(0, vocab_size - 1)

        invalid_byte_positions = self._stray_bytes(ids, bounds)
        visible = np.append(np.flatnonzero(self._shows[ids]), len(ids))
        leading_stops = np.minimum(
            visible[np.searchsorted(visible, bounds[:-1])] + 1, bounds[1:]
        )
        ids[expand_ranges(bounds[:-1], leading_stops - bounds[:-1])] += vocab_size
        ids[invalid_byte_positions] = 2 * vocab_size
        data, offsets = get_byte_buffer(self._surfaces.take(ids))
        texts = to_binary_array(data, offsets[bounds]).cast(pa.string())
        return texts.take(pa.array(np.arange(len(texts)), mask=undecodable))

    def _stray_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the positions of byte pieces that are not part of a valid UTF-8 sequence."""
        positions = np.flatnonzero(self._is_byte[ids])
        values, _ = get_byte_buffer(self._surfaces.take(ids[positions]))
        # Prefix each run with a zero byte so all runs are validated independently in one pass.
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | np.isin(positions, bounds)
        )
        decoded = str(np.insert(values, run_starts, 0), "utf-8", "surrogateescape")
        marked = re.sub("[\udc80-\udcff]", "\udcff", decoded).encode(
            "utf-8", "surrogateescape"
        )
        return np.insert(positions, run_starts, 0)[
            np.frombuffer(marked, np.uint8) == 0xFF
        ]


def encode_pieces(df: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Tokenise each text with a BPE model and add `pieces`, a struct of `ids` and `offsets`.

    Piece i covers the bytes from `offsets[i]` up to `offsets[i + 1]` of the original UTF-8 text.
    If one character yields several pieces, the last spans its bytes and the others have empty spans.
    No BOS or EOS id is added, and control strings in the input are treated as ordinary text.
    User-defined pieces are matched leftmost-longest and never split.

    Null or empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. A very long text is
    encoded in full in its own batch. Merges with equal scores apply left to right. Rows are encoded
    independently, so duplicates are preserved, empty input gives empty output and there is no
    shuffle. An existing `pieces` column is replaced. The model is read on the driver and broadcast.
    """
    set_default_arrow_batch_size(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.arrow_udf("ids array<int>, offsets array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(broadcast_model.value)
        for texts in batches:
            yield from (
                encoder.encode(texts[chunk])
                for chunk in slice_by_bytes(texts, _TEXT_BATCH_BYTES)
            )

    return df.withColumn("pieces", encode(sanitize_utf8(text_col)))


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "pieces.ids"
) -> DataFrame:
    """Decode each array of piece ids, of any length, into a `decoded` text column.

    Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD. A null or empty array
    decodes to an empty string, and an array with a null or out-of-vocabulary id decodes to null.
    Duplicates are preserved, empty input gives empty output, and an existing `decoded` column is
    replaced.
    """
    set_default_arrow_batch_size(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(read_model(model_file))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Decoder(broadcast_model.value).decode, batches)

    return df.withColumn("decoded", decode(F.col(ids_col)))
