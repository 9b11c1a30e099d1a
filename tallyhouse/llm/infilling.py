"""Build and invert fill-in-the-middle (FIM) examples using in-place byte rotations.

Each text is split at two points, and a sentinel is inserted before each segment. A single rotation,
implemented as three reversals, then moves the suffix forward:

    marked   <P>prefix<M>middle<S>suffix
    psm      <P>prefix<S>suffix<M>middle
    spm      <S>suffix<P>prefix<M>middle

Split points and form are derived from a hash of the row's id, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import get_byte_buffer, slice_by_bytes
from tallyhouse.llm.corpus import set_default_arrow_batch_size, sanitize_utf8

PLAIN, PSM, SPM = "plain", "psm", "spm"

_TEXT_BYTES = 1 << 20
# A reversal needs only two blocks of this size in addition to the text buffer.
_SWAP_BYTES = 1 << 16
_EXAMPLE_SCHEMA = (
    "n_units long, form string, prefix_chars long, middle_chars long, output string"
)
_EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
    }
)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of texts are transformed, and `spm_percent` of those use SPM form."""

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self) -> None:
        # Reject overlapping sentinels, which could combine with adjacent text to form another one.
        if any(left in right for left, right in permutations(self.marks, 2)) or any(
            right.startswith(left[start:])
            for left, right in product(self.marks, repeat=2)
            for start in range(1, len(left))
        ):
            raise ValueError("no sentinel may hold another, or end as one begins")

    @property
    def marks(self) -> tuple[bytes, bytes, bytes]:
        return (
            self.prefix_mark.encode(),
            self.middle_mark.encode(),
            self.suffix_mark.encode(),
        )


def _reverse(buffer: bytearray, start: int, stop: int) -> None:
    while size := min((stop - start) // 2, _SWAP_BYTES):
        left = slice(start, start + size)
        right = slice(stop - size, stop)
        buffer[left], buffer[right] = buffer[right][::-1], buffer[left][::-1]
        start, stop = start + size, stop - size


def _rotate(buffer: bytearray, start: int, split: int) -> None:
    """Swap `buffer[start:split]` and `buffer[split:]` in place."""
    _reverse(buffer, start, split)
    _reverse(buffer, split, len(buffer))
    _reverse(buffer, start, len(buffer))


def _rearrange(
    buffer: bytearray, splits: list[int], form: str, sentinels: tuple[bytes, ...]
) -> None:
    for offset, sentinel in reversed(list(zip((0, *splits), sentinels))):
        buffer[offset:offset] = sentinel
    middle_pos = splits[0] + len(sentinels[0])
    suffix_pos = splits[1] + len(sentinels[0]) + len(sentinels[1])
    _rotate(buffer, middle_pos if form == PSM else 0, suffix_pos)


def _restore_text(
    output: bytes | None, form: str | None, sentinels: tuple[bytes, ...]
) -> bytes | None:
    if form == PLAIN or output is None:
        return output
    buffer = bytearray(output)
    prefix_pos, middle_pos, suffix_pos = map(buffer.find, sentinels)
    is_valid_order = {
        PSM: 0 == prefix_pos < suffix_pos,
        SPM: 0 == suffix_pos < prefix_pos,
    }.get(form)
    if not is_valid_order or middle_pos < max(prefix_pos, suffix_pos):
        return None
    _rotate(buffer, suffix_pos, middle_pos if form == PSM else prefix_pos)
    for sentinel in sentinels:
        offset = buffer.find(sentinel)
        del buffer[offset : offset + len(sentinel)]
    return bytes(buffer)


def _find_unit_starts(
    data: np.ndarray, is_char_start: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each ASCII letter run or other character, plus the end offset."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_unit_start = np.append(is_char_start, True)
    is_unit_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_unit_start[offsets] = True
    return np.flatnonzero(is_unit_start)


def _generate_examples(
    texts: pa.Array, draws: pa.Array, sentinels: tuple[bytes, ...]
) -> Iterator[tuple]:
    data, offsets = get_byte_buffer(texts.fill_null(""))
    is_char_start = data & 0xC0 != 0x80
    unit_starts = _find_unit_starts(data, is_char_start, offsets)
    first_unit_indices = np.searchsorted(unit_starts, offsets)
    unit_counts = np.diff(first_unit_indices)
    split_indices = np.sort(
        [draws.field(name).to_numpy() % (unit_counts + 1) for name in ("one", "other")],
        0,
    )
    splits = (
        unit_starts[first_unit_indices[:-1] + split_indices] - offsets[:-1]
    ).T.tolist()
    for row, form in enumerate(draws.field("form").to_pylist()):
        row_slice = slice(offsets[row], offsets[row + 1])
        buffer = bytearray(data[row_slice])
        if (
            form == PLAIN
            or not buffer
            or any(sentinel in buffer for sentinel in sentinels)
        ):
            yield unit_counts[row], PLAIN, None, None, buffer
        else:
            prefix_chars, middle_chars, _ = map(
                np.count_nonzero, np.split(is_char_start[row_slice], splits[row])
            )
            _rearrange(buffer, splits[row], form, sentinels)
            yield unit_counts[row], form, prefix_chars, middle_chars, buffer


def _draw_cuts_and_form(id_col: str, config: InfillingConfig) -> Column:
    """Derive both split point draws and the `form` from a SHA-256's first four 32-bit words."""
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col(id_col).cast("string")), 256
    )
    split_draw_a, split_draw_b, fim_draw, spm_draw = (
        F.zeroifnull(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long"))
        for i in range(4)
    )
    form = (
        F.when(digest.isNull() | (fim_draw % 100 >= config.percent), PLAIN)
        .when(spm_draw % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )
    return F.struct(
        split_draw_a.alias("one"), split_draw_b.alias("other"), form.alias("form")
    )


def make_infilling(
    df: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add an `example` struct with `n_units`, `form`, `prefix_chars`, `middle_chars` and `output`.

    Texts are split between units, where a unit is a run of ASCII letters or any other single
    character. Equal split points give an empty middle. A text stays in plain form, with null
    lengths, if it is not sampled, contains a sentinel, is empty or null (treated as empty), or has
    a null id. Invalid UTF-8 is replaced with U+FFFD, and long texts are never truncated. Duplicate
    rows produce identical examples, empty input produces an empty result, and no shuffle is needed.
    An existing `example` column is overwritten.
    """
    set_default_arrow_batch_size(df.sparkSession)
    sentinels = config.marks

    @F.arrow_udf(_EXAMPLE_SCHEMA)
    def rearrange(texts: pa.Array, draws: pa.Array) -> pa.Array:
        batches = (
            _generate_examples(texts[span], draws[span], sentinels)
            for span in slice_by_bytes(texts, _TEXT_BYTES)
        )
        return pa.array(
            [example for batch in batches for example in batch], _EXAMPLE_ARROW_TYPE
        )

    return df.withColumn(
        "example",
        rearrange(sanitize_utf8(text_col), _draw_cuts_and_form(id_col, config)),
    )


def restore_infilling(
    df: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    output: str = "example.output",
    form: str = "example.form",
) -> DataFrame:
    """Add a `restored` column with the original text, rebuilt from only `output` and `form`.

    Handles texts of any length. The value is null if either input is null or the sentinels do not
    match the form. Duplicate rows are preserved, empty input produces an empty result, and an
    existing `restored` column is overwritten.
    """
    set_default_arrow_batch_size(df.sparkSession)
    sentinels = config.marks

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        examples = zip(outputs.to_pylist(), forms.to_pylist())
        return pa.array(
            [_restore_text(*example, sentinels) for example in examples], pa.string()
        )

    return df.withColumn(
        "restored", restore(sanitize_utf8(output).cast("binary"), F.col(form))
    )
