"""Words, lines and their hashes for whole Arrow batches of text, without a Python loop per word.

Texts are handled as UTF-8 bytes.  A word is a run of bytes other than space and the control
characters 9 to 13, so lower-casing A to Z and cutting at those bytes never touches a
multi-byte character.  The hash of any span of a buffer comes from one running sum
(a polynomial over the bytes, modulo 2**64), so hashing costs the same for any number of spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; bounds the temporary arrays of a task.  A longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z lower-cased and all others unchanged."""
    return _LOWER[data]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes: first row, offsets, bytes.  Null reads as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def _runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that stay within one row: row, start, end."""
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begin[cuts] = inside[cuts]
    end[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begin)
    return np.searchsorted(offsets, starts, "right") - 1, starts, np.flatnonzero(end) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every word."""
    return _runs(~_SPACE[data], offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every line, blank ones included; each row has at least one."""
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([offsets[1:], breaks])
    rows = np.concatenate([np.arange(len(offsets) - 1), row])
    order_s, order_e = np.lexsort((starts, rows)), np.lexsort((ends, rows))
    return rows[order_s], starts[order_s], ends[order_e]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _table(name: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 8 * SLICE_BYTES:  # tables for very long texts aren't kept
            _powers[name] = table
    return table


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sum over the bytes, one value longer than ``data``; see :func:`span_hashes`."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _table("up", _BASE, len(data))[:len(data)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of the bytes behind ``total``; equal bytes have equal hashes anywhere."""
    return mix((total[ends] - total[starts]) * _table("down", _BASE_INVERSE, len(total))[starts])


def join_hashes(*parts: np.ndarray) -> np.ndarray:
    """One hash for each tuple of hashes; the order counts."""
    out = parts[0]
    for part in parts[1:]:
        out = mix(out * _BASE + part)
    return out


_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of letters and digits (all bytes from 128 on count), A to Z lower-cased."""
    row, start, end = _runs(_TERM[data], offsets)
    return row, span_hashes(running_hash(lower_ascii(data)), start, end)


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, end to end."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
