"""Packing documents into training sequences by laying their tokens end to end and cutting.

The first pass encodes every text and stores its token ids with the number of tokens before
it in its partition.  Running sums over the partitions' totals then give every document its
offset in the whole stream, and the second pass cuts each document where it crosses a
multiple of the sequence length.  Every piece is a boundary record: whose tokens, where they
start in the document, and where they lie in which sequence.  All sequences are full but the last.

Results by case: null and empty texts are one end token; long texts run over as many
sequences as they need; repeated rows are packed as often as they come; an empty table gives
no pieces.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import sized, stored
from .text_arrays import lower_ascii, running_hash, span_hashes, text_slices, words

SEQUENCE_LENGTH = 4096
END_TOKEN = 2


def _letters_below(limit: int) -> np.ndarray:
    """Which code points are letters, and stay so once composed and lower-cased."""
    return np.array([unicodedata.normalize("NFC", chr(c)).lower()[-1].isalpha() for c in range(limit)])


#: Punctuation by byte, and letters of one or two UTF-8 bytes by code point.
PUNCTUATION = np.isin(np.arange(256), np.frombuffer(string.punctuation.encode(), np.uint8))
LETTERS = _letters_below(0x800)


def split_tails(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' start and end, with the punctuation after a word's last letter as a word of its own."""
    if not len(start):
        return start, end
    solid = np.maximum.accumulate(np.where(PUNCTUATION[data], -1, np.arange(len(data))))
    last = solid[end - 1]  # the last byte before the punctuation
    split = np.flatnonzero((last >= start) & (last < end - 1))
    low, high = data[last[split]].astype(np.int64), data[np.maximum(last[split] - 1, 0)].astype(np.int64)
    two_bytes = (low >= 0x80) & (high >= 0xC0) & (high < 0xE0)
    split = split[np.where(two_bytes, LETTERS[(high & 31) << 6 | low & 63], (low < 0x80) & LETTERS[low])]
    tail = last[split] + 1
    ends = end.copy()
    ends[split] = tail
    return np.insert(start, split + 1, tail), np.insert(ends, split + 1, end[split])


class WordEncoder:
    """Token ids of whole texts for tokenizers that never join text across white space.

    Words repeat, so each is encoded once and its ids are kept; a text's ids are the ids of
    its words in order.  Punctuation after a word's last letter is a word of its own, since the
    tokenizer's split pattern always parts the two.  The memory is a few flat arrays.  When it
    holds more than ``most`` words, the half that was not met for the longest time goes.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.most, self.turn = most, 0
        self.known = np.zeros(0, np.uint64)  # hashes, sorted
        self.start, self.size, self.met = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.pool = np.zeros(0, self.kind)  # the words' ids, end to end

    def _ids_of(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words at these places, end to end."""
        size = self.size[at].astype(np.int64)
        return self.pool[np.arange(size.sum()) + np.repeat(self.start[at] - np.cumsum(size) + size, size)]

    def _drop_old(self) -> None:
        if len(self.known) > self.most:
            kept = np.flatnonzero(self.met > np.median(self.met[self.met < self.turn]) if (self.met < self.turn).any() else self.met == self.turn)
            pool = self._ids_of(kept)
            self.known, self.size, self.met = self.known[kept], self.size[kept], self.met[kept]
            self.start, self.pool = np.cumsum(self.size, dtype=np.int64) - self.size, pool

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode words that are new here; ``hashes`` are sorted."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.array([len(x) for x in found], np.int32)
        ids = np.fromiter((i for x in found for i in x), self.kind, int(size.sum()))
        at = np.searchsorted(self.known, hashes)
        self.start = np.insert(self.start, at, len(self.pool) + np.cumsum(size, dtype=np.int64) - size)
        self.known, self.size = np.insert(self.known, at, hashes), np.insert(self.size, at, size)
        self.met = np.insert(self.met, at, self.turn)
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows together, and the number of tokens of each row."""
        _, start, end = words(data, offsets)
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens are written in lower case only, and hold punctuation
            data = lower_ascii(data)
            start, end = split_tails(data, start, end)
        self.turn += 1
        unique, first, which = np.unique(span_hashes(running_hash(data), start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, unique)
        held = np.zeros(len(unique), bool)
        inside = at < len(self.known)
        held[inside] = self.known[at[inside]] == unique[inside]
        self.met[at[held]] = self.turn
        if not held.all():
            self._drop_old()
            new = first[~held]
            self._learn(unique[~held], [raw[s:e].decode() for s, e in zip(start[new].tolist(), end[new].tolist())])
            at = np.searchsorted(self.known, unique)
        at = at[which]
        row = np.searchsorted(offsets, start, "right") - 1
        return self._ids_of(at), np.bincount(row, self.size[at], len(offsets) - 1).astype(np.int64)


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that tasks that follow each other share its words."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, part, before (tokens ahead in its part), doc_tokens, ids (little-endian, 16 or 32 bits each)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, offsets, data in text_slices(batch.column("text")):
                ids, n = encoder.encode(data, offsets)
                stop = np.cumsum(n)
                ids = np.insert(ids, stop, END_TOKEN)
                stop += np.arange(1, len(stop) + 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(n)), pa.array(np.full(len(n), part, np.int32)),
                    pa.array(before + stop - n - 1), pa.array(n + 1),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n), [
                        None, pa.py_buffer(np.concatenate([[0], stop]) * ids.itemsize), pa.py_buffer(ids.tobytes())])
                    .cast(pa.binary()),
                ], ["doc_id", "part", "before", "doc_tokens", "ids"])
                before += int(stop[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, part int, before long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of all documents: doc_id, start, length, doc_tokens, sequence_id, offset, ids (32 bits each).

    ``tokenizer`` is the path of a file of the tokenizers library that every executor can open;
    its model must split at white space.
    """
    parts = stored(encoded(docs, tokenizer))
    totals = parts.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    # One row for each partition of the input.
    offsets = sized(stored(totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("row", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
            for i, (at, n, ids) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("at", "doc_tokens")],
                                                 batch.column("ids"))):
                ids = np.frombuffer(ids.as_buffer(), "<u2" if len(ids.as_buffer()) == 2 * n else "<u4").astype("<u4")
                start = 0
                while start < n:
                    size = min(n - start, length - (at + start) % length)
                    for k, v in zip(out, (i, start, size, n, (at + start) // length, (at + start) % length,
                                          ids[start:start + size].tobytes())):
                        out[k].append(v)
                    start += size
            row = pa.array(out.pop("row"), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), *[pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in out.items()]],
                ["doc_id", *out])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return parts.join(offsets, "part").select("doc_id", (F.col("offset") + F.col("before")).alias("at"), "doc_tokens", "ids") \
        .mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
