"""Exact removal of long byte strings that occur more than once in the corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in the same
document or another, is removed.  Strings are judged on the input.

Sorting the suffixes of all positions would move each text hundreds of times.  So suffixes
are taken at anchors only: the position with the smallest hash among the first ``REACH`` of
a string.  Equal strings have their anchors at the same place, so they meet as suffixes that
agree for the rest of the string, and before the anchor as well.

* Anchors whose whole surroundings recur need no comparison: all strings around them repeat.
* For the others, the surroundings are dealt out by Spark's sampled range splitters on the
  leading bytes of the suffix.  Equal leading bytes never part, so no comparison crosses a
  range's boundary.  Each run is sorted by multikey quicksort, forwards from the anchor and
  backwards before it; common prefixes of neighbours then tell which strings around an anchor
  are equal to others.

Results by case: null and empty texts have no bytes; shorter texts lose nothing; long texts
count whole; rows that repeat remove each other's text; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import row_keys, stored
from .text_arrays import join_hashes, running_hash, span_hashes, text_slices

LENGTH = 400
REACH = 256  # a power of two, below LENGTH
GRAM = 16  # bytes whose hash chooses the anchors
LEADING = LENGTH - REACH + 1  # bytes after an anchor that equal strings share at least
#: Surroundings that are compared together, unless more share their leading bytes.
RUN = 20_000


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and position of every anchor, and how many bytes of the text before and after it count."""
    size = np.diff(offsets)
    long = np.flatnonzero(size >= LENGTH)
    if not len(long):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    starts = np.arange(len(data) - GRAM + 1)
    key = span_hashes(running_hash(data), starts, starts + GRAM) >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)
    step = 1
    while step < REACH:  # smallest of 2, 4, 8, ... positions on
        key = np.minimum(key[:-step], key[step:])
        step *= 2
    change = np.zeros(len(data) + 1, np.int64)
    change[offsets[long]] += 1
    change[offsets[long + 1] - LENGTH + 1] -= 1
    begins = np.flatnonzero(np.cumsum(change)[:len(data)] > 0)
    at = np.unique(key[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.searchsorted(offsets, at, "right") - 1
    return row, at, np.minimum(at - offsets[row], REACH - 1), np.minimum(offsets[row + 1] - at, LENGTH)


def anchors(docs: DataFrame) -> DataFrame:
    """_k1, _k2 (the document), at, before, after, lead and around (hashes of the leading bytes and the surroundings)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column("text")):
                row, at, before, after = find_anchors(data, offsets)
                if not len(at):
                    continue
                total = running_hash(data)
                around = join_hashes(span_hashes(total, at - before, at + after), before.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(k).take(pa.array(first + row)) for k in ("_k1", "_k2")], pa.array(at - offsets[row]),
                     pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32)),
                     *[pa.array(h.view(np.int64)) for h in (span_hashes(total, at, at + LEADING), around)]],
                    ["_k1", "_k2", "at", "before", "after", "lead", "around"])

    return docs.select("_k1", "_k2", "text").mapInArrow(
        find, "_k1 long, _k2 int, at long, before int, after int, lead long, around long")


def multikey_sort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte strings of equal length, and the length of the prefix that each shares with the one before it.

    Rows are parted by eight bytes at a time; only those still equal go on to the next eight.
    """
    keys = np.ascontiguousarray(rows).view(">u8").astype(np.uint64)
    order, group = np.arange(len(rows)), np.zeros(len(rows), np.int64)  # group: where its equals begin in the order
    shared = np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))  # places in the order
    for depth in range(keys.shape[1]):
        if len(active) < 2:
            break
        key = keys[order[active], depth]
        by = np.lexsort((key, group[active]))
        order[active], key = order[active[by]], key[by]
        same_group = np.append(False, group[active[1:]] == group[active[:-1]])
        equal = same_group & np.append(False, key[1:] == key[:-1])
        parted = np.flatnonzero(same_group & ~equal)
        a, b = rows[order[active[parted]], depth * 8:depth * 8 + 8], rows[order[active[parted - 1]], depth * 8:depth * 8 + 8]
        shared[active[parted]] = depth * 8 + (a != b).argmax(1)
        begins = np.flatnonzero(~equal)
        group[active] = np.repeat(active[begins], np.diff(np.append(begins, len(active))))
        active = active[equal | np.append(equal[1:], False)]
    last = np.append(False, group[1:] == group[:-1])[:len(rows)]
    shared[last] = rows.shape[1]
    return order, shared


def compare(after: np.ndarray, n_after: np.ndarray, before: np.ndarray, n_before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the first and last start (as distance before it) of a string equal to one at another anchor; -1 for none.

    ``after`` and ``before`` hold the bytes on both sides, each read away from the anchor.
    """
    n = len(after)
    least, most = np.full(n, -1), np.full(n, -1)
    (by_after, same_after), (by_before, same_before) = multikey_sort(after), multikey_sort(before)
    right, left = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for distance in range(min(REACH, int(n_before.max(initial=0)) + 1)):
        right[by_after] = np.cumsum(same_after < LENGTH - distance)
        left[by_before] = np.cumsum(same_before < distance)
        whole = np.flatnonzero((n_before >= distance) & (n_after >= LENGTH - distance))
        _, which, count = np.unique(right[whole] * (n + 1) + left[whole], return_inverse=True, return_counts=True)
        found = whole[count[which] > 1]
        most[found] = distance
        least[found] = np.where(least[found] < 0, distance, least[found])
    return least, most


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """_k1, _k2, at, n, lead (leading bytes), before and after (bytes) for the anchors in ``places`` (open: array of at, n)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k1, k2, text, places in zip(*[batch.column(c).to_pylist() for c in ("_k1", "_k2")], batch.column("text"), batch.column("open").to_pylist()):
                data = text.as_buffer().to_pybytes()
                rows += [(k1, k2, p["at"], p["n"], data[p["at"]:p["at"] + 32], data[max(p["at"] - REACH + 1, 0):p["at"]][::-1],
                          data[p["at"]:p["at"] + LENGTH]) for p in places]
            names = ("_k1", "_k2", "at", "n", "lead", "before", "after")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, kinds)], list(names))

    return docs.join(places, ["_k1", "_k2"]).select("_k1", "_k2", "text", "open").mapInArrow(
        cut, "_k1 long, _k2 int, at long, n long, lead binary, before binary, after binary")


def _compared(surroundings: DataFrame) -> DataFrame:
    """_k1, _k2, start, end of the bytes around each anchor that equal strings at other anchors cover."""

    def padded(column: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        out = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in column), np.uint8).reshape(len(column), width)
        return out, np.array([len(x) for x in column])

    def judge(run: pa.Table) -> pa.RecordBatch:
        least, most = compare(*padded(run["after"].to_pylist(), LENGTH), *padded(run["before"].to_pylist(), REACH))
        found = np.flatnonzero((most >= 0) & (run["n"].to_numpy() == 1))
        at = run["at"].to_numpy()[found]
        keys = [run[k].combine_chunks().take(pa.array(found)) for k in ("_k1", "_k2")]
        return pa.RecordBatch.from_arrays([*keys, pa.array(at - most[found]), pa.array(at - least[found] + LENGTH)], ["_k1", "_k2", "start", "end"])

    def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            kept.append(batch)
            if sum(b.num_rows for b in kept) >= RUN:
                run = pa.Table.from_batches(kept)
                lead = run["lead"].to_pylist()
                cut = len(lead) - 1
                while cut and lead[cut - 1] == lead[-1]:
                    cut -= 1
                if cut:
                    yield judge(run.slice(0, cut))
                    kept = run.slice(cut).combine_chunks().to_batches()
        if kept:
            yield judge(pa.Table.from_batches(kept))

    return surroundings.repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(
        compare_runs, "_k1 long, _k2 int, start long, end long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """_k1, _k2, spans (start, end) of repeated strings, overlapping, for documents that have any.  ``docs`` has the keys and text."""
    found = anchors(docs)
    contexts = stored(found.groupBy("lead", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("_k1", "_k2", "at")).alias("place")))
    recurring = stored(contexts.where("n > 1").select("around"))
    whole = found.join(recurring, "around").where(F.col("before") + F.col("after") >= LENGTH).select(
        "_k1", "_k2", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))
    # Of surroundings that recur, one stands for all.
    unsure = contexts.groupBy("lead").agg(F.count(F.lit(1)).alias("different"), F.min("n").alias("least")).where("different > 1 AND least = 1")
    places = contexts.join(stored(unsure.select("lead")), "lead").select("place.*", "n").groupBy("_k1", "_k2").agg(
        F.collect_list(F.struct("at", "n")).alias("open"))
    return whole.unionByName(_compared(stored(_surroundings(docs, places)))).groupBy("_k1", "_k2").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (maximal runs: start, end) and kept (the remaining bytes, which may cut a character)."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                runs: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                size.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *[r[1] for r in runs]], [*[r[0] for r in runs], len(data)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    keyed = docs.select("doc_id", "text", *row_keys("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(stored(repeated_spans(keyed)), ["_k1", "_k2"], "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
