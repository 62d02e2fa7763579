"""How the tokens of two tokenizers cover the same text, and which pairs of tokens usually meet.

Both tokenizers cut the same bytes: a space and then the text.  Places where tokens of both end
cut the text into groups, the smallest stretches that both cover with whole tokens.  Two tokens
are linked where their bytes overlap.  A pair of token ids counts once for each document of the
corpus that holds it linked, and a document's links are measured against these counts.

Equal texts give equal tokens, so documents are first brought together by their full text.  Each
distinct text is encoded and aligned once; its pairs then count as often as it has documents, and
its measures go back to all of them.

The table of pair counts is read in slices of bounded size, each of which every text's links are
looked up in, so its size doesn't matter to a task's memory.

Results by case: texts that are null or empty, or that a tokenizer doesn't give back byte by byte
(because it normalises them, say), have no tokens and all measures 0; long texts count whole;
repeated rows count as documents of their own; null doc_ids take part; an empty table gives an
empty table.  Texts are told apart by hashes of 96 bits when measures go back to documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import row_keys, stored
from .text_arrays import text_slices

#: How a byte-level tokenizer cuts a text into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pairs of token ids whose counts are looked up at a time (12 bytes each).
SLICE_PAIRS = 4_000_000
#: Bytes of text that are encoded at a time, unless one text is longer.
ENCODED_BYTES = 1 << 19


class TokenBytes:
    """The bytes that each token id stands for, laid end to end."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.pool[np.arange(size.sum()) + np.repeat(self.start[ids] - np.cumsum(size) + size, size)]


def byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Ids by a byte-level BPE file of the tokenizers library; the strings of special tokens are plain text."""

    #: White space that the word pattern would take too much stack for.
    BLANK = re.compile(r"\s{10000}")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        symbols = byte_symbols()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        tokens = {i: bytes(symbols[c] for c in t) for t, i in described["model"]["vocab"].items() if t not in special}
        self.bytes = TokenBytes([tokens.get(i, b"") for i in range(max([*tokens, *special.values()]) + 1)])
        # Ids are in the order of the merges, so they serve as ranks.
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return [self.plain.encode(" " + t, add_special_tokens=False).ids if self.BLANK.search(t) else self.encoding.encode_ordinary(" " + t)
                for t in texts]


class PieceEncoder:
    """Ids by a sentencepiece model with byte fallback, which puts the space before the text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = TokenBytes([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i)
                                 else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


_encoders: dict[tuple[str, str], tuple[ByteLevelEncoder, PieceEncoder]] = {}


def _encoders_of(byte_level: str, piece: str) -> tuple[ByteLevelEncoder, PieceEncoder]:
    """Both encoders, read once per Python worker."""
    key = (byte_level, piece)
    if key not in _encoders:
        _encoders[key] = (ByteLevelEncoder(byte_level), PieceEncoder(piece))
    return _encoders[key]


def _number_strings(ids: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in decimal, each followed by its separator, as bytes; and where each ends."""
    width = np.ones(len(ids), np.int64)
    for power in range(1, 8):
        width += ids >= 10**power
    out = np.zeros((len(ids), int(width.max(initial=1)) + 1), np.uint8)
    for place in range(out.shape[1] - 1):
        shown = width > place
        out[shown, place] = 48 + ids[shown] // 10**(width[shown] - 1 - place) % 10
    out[np.arange(len(ids)), width] = separators
    return out[np.arange(out.shape[1]) <= width[:, None]], np.cumsum(width + 1)


class Alignment:
    """Groups and links of a run of texts, given both tokenizers' ids and the bytes that each id stands for."""

    def __init__(self, a: np.ndarray, a_text: np.ndarray, a_size: np.ndarray, b: np.ndarray, b_text: np.ndarray, b_size: np.ndarray, texts: int):
        self.a, self.b, self.texts = a, b, texts
        # Texts lie end to end, so the last tokens of both end together and no group crosses a text's end.
        a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
        cuts = np.union1d(a_end, b_end)  # each stretch between cuts belongs to one linked pair
        self.link_a, self.link_b = np.searchsorted(a_end, cuts), np.searchsorted(b_end, cuts)
        self.link_text = a_text[self.link_a]
        shared = np.intersect1d(a_end, b_end, assume_unique=True)
        self.a_group, self.b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        self.group_text = a_text[np.searchsorted(a_end, shared)]
        self.a_text, self.b_text = a_text, b_text

    def group_strings(self) -> list[bytes]:
        """For each text its groups as ``a1,a2|b1;a3|b2``: ids of the first tokenizer, then of the second."""
        group = np.concatenate([self.a_group, self.b_group])
        second = np.repeat([0, 1], [len(self.a), len(self.b)])
        order = np.argsort(group * 2 + second, kind="stable")
        side = (group * 2 + second)[order]
        last = np.append(side[1:] != side[:-1], True)[:len(side)]
        separators = np.where(last, np.where(side % 2 == 0, ord("|"), ord(";")), ord(","))
        data, end = _number_strings(np.concatenate([self.a, self.b])[order], separators)
        text = np.concatenate([self.a_text, self.b_text])[order]
        bounds = np.append(0, end)[np.searchsorted(text, np.arange(self.texts + 1))].tolist()
        data = data.tobytes()
        return [data[x:max(y - 1, x)] for x, y in zip(bounds, bounds[1:])]  # without the last separator


def _flat(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids and which text each is of."""
    size = [len(x) for x in encoded]
    ids = np.fromiter((i for x in encoded for i in x), np.int64, sum(size))
    return ids, np.repeat(np.arange(len(encoded)), size)


def _given_back(encoder: TokenBytes, ids: np.ndarray, text: np.ndarray, raw: list[bytes]) -> np.ndarray:
    """Which texts the tokens' bytes join to."""
    want = np.frombuffer(b"".join(raw), np.uint8)
    size = np.array([len(r) for r in raw])
    fine = np.bincount(text, encoder.size[ids], len(raw)).astype(np.int64) == size
    have, at = encoder.joined(ids[fine[text]]), np.flatnonzero(np.repeat(fine, size))
    fine[np.searchsorted(np.cumsum(size), at[have != want[at]], "right")] = False
    return fine


#: Columns of :func:`aligned_texts`: the text's key and documents, its measures, and its links as pairs of ids with their numbers.
ALIGNED = "_k1 long, _k2 int, documents long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, pairs binary, times binary"


def aligned_texts(texts: DataFrame, byte_level: str, piece: str, with_groups: bool = False) -> DataFrame:
    """Encode and align each row's text once; see :data:`ALIGNED`.  ``groups`` is null unless asked for."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_encoder, second_encoder = _encoders_of(byte_level, piece)
        vocabulary = len(second_encoder.bytes.size)
        for batch in batches:
            column = batch.column("text")
            for first, offsets, _ in text_slices(column, ENCODED_BYTES):
                n = len(offsets) - 1
                strings = [t or "" for t in column.slice(first, n).to_pylist()]
                raw = [b" " + t.encode() for t in strings]
                (a, a_text), (b, b_text) = _flat(first_encoder(strings)), _flat(second_encoder(strings))
                fine = np.array([t != "" for t in strings]) & _given_back(first_encoder.bytes, a, a_text, raw) & _given_back(
                    second_encoder.bytes, b, b_text, raw)
                a, a_text, b, b_text = a[fine[a_text]], a_text[fine[a_text]], b[fine[b_text]], b_text[fine[b_text]]
                found = Alignment(a, a_text, first_encoder.bytes.size[a], b, b_text, second_encoder.bytes.size[b], n)
                strings = found.group_strings()
                pair = a[found.link_a] * vocabulary + b[found.link_b]
                order = np.lexsort((pair, found.link_text))
                pair, text = pair[order], found.link_text[order]
                new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1]))[:len(pair)])
                times = np.diff(np.append(new, len(pair))).astype("<u4")
                pair, bounds = pair[new].astype("<u8" if vocabulary * len(first_encoder.bytes.size) > 1 << 32 else "<u4"), \
                    np.searchsorted(text[new], np.arange(n + 1)).tolist()
                count = lambda rows: pa.array(np.bincount(rows, minlength=n).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(first, n) for c in ("_k1", "_k2", "documents")],
                     count(a_text), count(b_text), count(found.group_text), count(found.link_text),
                     pa.array([s.decode() for s in strings] if with_groups else [None] * n, pa.string()),
                     pa.array([hashlib.sha256(s).hexdigest() if s else "" for s in strings], pa.string()),
                     *[pa.array([x[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary()) for x in (pair, times)]],
                    ["_k1", "_k2", "documents", "n_a", "n_b", "n_groups", "n_links", "groups", "groups_sha256", "pairs", "times"])

    return texts.select("_k1", "_k2", "documents", "text").mapInArrow(align, ALIGNED)


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair and number of all links of a batch of aligned texts."""
    times = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column("times")]
    size = np.array([len(t) for t in times])
    kinds = [np.frombuffer(x.as_buffer(), "<u4" if len(x.as_buffer()) == 4 * n else "<u8") for x, n in zip(batch.column("pairs"), size)]
    return np.repeat(np.arange(len(size)), size), np.concatenate(kinds).astype(np.int64), np.concatenate(times).astype(np.int64)


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, documents: how many documents hold each pair of token ids linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents = np.zeros(0, np.int64), np.zeros(0, np.int64)
        out = lambda: pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], ["pair", "documents"])
        for batch in _small(batches, 2000):
            row, pair, _ = _unpacked(batch)
            pairs, which = np.unique(np.concatenate([pairs, pair]), return_inverse=True)
            documents = np.bincount(which, np.concatenate([documents, batch.column("documents").to_numpy()[row]]), len(pairs)).astype(np.int64)
            if len(pairs) > SLICE_PAIRS:
                yield out()
                pairs, documents = pairs[:0], documents[:0]
        yield out()

    return aligned.select("pairs", "times", "documents").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents"))


def _slices(counts: DataFrame, vocabulary: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The table of pairs in slices that keep an id's pairs together: pair (sorted), its documents, and whether these are the id's most."""
    first = F.expr(f"pair div {vocabulary}")
    per_id = counts.groupBy(first.alias("id")).count().orderBy("id").toPandas()  # one row for each id of the vocabulary, at most
    if not len(per_id):
        return
    of_slice = (per_id["count"].cumsum() - per_id["count"]) // SLICE_PAIRS
    for _, ids in per_id["id"].groupby(of_slice):
        part = counts.where(first.between(int(ids.min()), int(ids.max()))).toPandas()
        order = np.argsort(part["pair"].to_numpy())
        pair, documents = part["pair"].to_numpy()[order], part["documents"].to_numpy()[order]
        starts = np.flatnonzero(np.append(True, pair[1:] // vocabulary != pair[:-1] // vocabulary))
        most = np.repeat(np.maximum.reduceat(documents, starts), np.diff(np.append(starts, len(pair))))
        yield pair, documents, documents == most


def _measured(aligned: DataFrame, counts: DataFrame, vocabulary: int) -> DataFrame:
    """_k1, _k2, n_best, count_sum of each text."""
    found = None
    for piece in _slices(counts, vocabulary):
        table = aligned.sparkSession.sparkContext.broadcast(piece)

        def look_up(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            known, documents, best = table.value
            for batch in _small(batches):
                row, pair, times = _unpacked(batch)
                at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
                times = np.where(known[at] == pair, times, 0)
                # Sums stay whole numbers: exact up to 2**53 links times documents.
                sums = [np.bincount(row, x, batch.num_rows).astype(np.int64) for x in (times * best[at], times * documents[at])]
                yield pa.RecordBatch.from_arrays([batch.column("_k1"), batch.column("_k2"), *map(pa.array, sums)], ["_k1", "_k2", "n_best", "count_sum"])

        part = aligned.select("_k1", "_k2", "pairs", "times").mapInArrow(look_up, "_k1 long, _k2 int, n_best long, count_sum long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return aligned.select("_k1", "_k2", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    return found.groupBy("_k1", "_k2").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, byte_level: str, piece: str, with_groups: bool = False) -> DataFrame:
    """How both tokenizers' tokens cover each document: one row for each row of ``docs``.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the most
    common one of its first id), count_sum (the links' pair counts summed), groups_sha256 and, if
    asked for, groups (``a1,a2|b1;a3|b2``: the ids of each group).  ``byte_level`` is the path of
    a byte-level BPE file of the tokenizers library, ``piece`` that of a sentencepiece model;
    every executor must be able to open them.
    """
    keyed = docs.select("doc_id", "text", *row_keys("text"))
    texts = keyed.where("text != ''").groupBy("text").agg(
        F.count(F.lit(1)).alias("documents"), F.first("_k1").alias("_k1"), F.first("_k2").alias("_k2"))
    aligned = stored(aligned_texts(texts, byte_level, piece, with_groups))
    counts = stored(pair_counts(aligned))
    from sentencepiece import SentencePieceProcessor

    sums = _measured(aligned, counts, SentencePieceProcessor(model_file=piece).get_piece_size())
    measures = stored(aligned.drop("pairs", "times", "documents").join(sums, ["_k1", "_k2"]))
    none = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    return stored(keyed.drop("text")).join(measures, ["_k1", "_k2"], "left").select(
        "doc_id", *[none(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")], text("groups_sha256"),
        *([text("groups")] if with_groups else []))
