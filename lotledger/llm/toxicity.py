"""Toxicity of documents by the labelled examples that resemble them most.

All terms of a text count, weighted by TF-IDF with document frequencies over all documents.  A
block-max index of the examples finds those nearest by cosine.  They vote, each with the
squared cosine that it has when terms weigh more the more their presence depends on the label, and
the vote is calibrated on the examples themselves, each judged by the others.

Results by case: null and empty texts, and texts that share no term with any example, get the
share of label 1 among examples that share none with another, and no evidence; a term of no example counts in a
text's length, as one that a single document has; long texts count whole; repeated rows get equal
scores; without examples of both labels all scores are 0.5; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored
from .learning import Calibration, labelled_sample
from .text_arrays import ranges, terms, text_slices

EXAMPLES = 5000  # of each label, at most
NEIGHBOURS = 25
#: Examples in a block of the index, and blocks visited before any is ruled out.
BLOCK = 64
FIRST_BLOCKS = 2
#: What a bound may fall short of a cosine by rounding.
ROUNDING = 1e-5
#: Chi-square at which a term's weight in the votes doubles.
DEPENDENCE = 10.0
#: Texts compared with all examples at a time.
BATCH = 128
#: Postings added up at a time, but for those of a single text.
POSTINGS = 1 << 18
#: Share of the examples from which on a term has a row of its own in the index.
FREQUENT = 0.05


def _term_frequencies(texts: pa.Array, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row; row, term number and count, sorted by row; and each row's squared length in unknown terms."""
    for first, offsets, data in text_slices(texts):
        row, term = terms(data, offsets)
        at = np.minimum(np.searchsorted(known, term), len(known) - 1)
        found = known[at] == term
        cell, count = np.unique(row[found] * len(known) + at[found], return_counts=True)
        row, term = row[~found], term[~found]
        order = np.lexsort((term, row))
        row, term = row[order], term[order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[:len(row)])
        unknown = np.bincount(row[new], (1 + np.log(np.diff(np.append(new, len(row)))))**2, len(offsets) - 1)
        yield first, cell // len(known), cell % len(known), count, unknown


def _alike_together(row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int, terms: int) -> np.ndarray:
    """An order of the rows in which each stands with others that resemble the same one of some evenly chosen rows."""
    best, nearest = np.zeros(rows), np.zeros(rows, int)
    bounds = np.searchsorted(row, np.arange(rows + 1))
    for pivot in range(0, rows, max(int(rows**0.5), 1)):
        mine = slice(bounds[pivot], bounds[pivot + 1])
        vector = np.zeros(terms, np.float32)
        vector[term[mine]] = weight[mine]
        cosine = np.bincount(row, vector[term] * weight, rows)
        nearest[cosine > best] = pivot
        best = np.maximum(best, cosine)
    return np.lexsort((-best, nearest))


class Index:
    """Labelled examples by the terms they hold, in blocks with the largest weight that each term has there.

    A text's products with those weights bound its cosines with all examples of a block.  The
    most promising blocks are visited first, and then all that may hold an example as near as
    the nearest found, so the result is that of a comparison with every example.  Terms
    that many examples hold are rows of a matrix, all others lists.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, count: np.ndarray, idf: np.ndarray, label: np.ndarray, ids: list,
                 factor: np.ndarray | None = None, terms: np.ndarray | None = None):
        """``row`` is sorted; ``terms`` are the terms' hashes, ``factor`` is how much more each weighs in the votes."""
        self.idf, self.terms = idf.astype(np.float32), terms
        self.factor = np.ones(len(idf), np.float32) if factor is None else factor.astype(np.float32)
        example = np.flatnonzero(np.bincount(row))
        n = len(example)
        row = np.searchsorted(example, np.arange(len(label))).astype(np.int32)[row]
        weight = (1 + np.log(count.astype(np.float32))) * self.idf[term]
        weight /= np.sqrt(np.bincount(row, weight * weight, n)).astype(np.float32)[row]
        self.order = _alike_together(row, term, weight, n, len(idf))  # the example at each place
        self.place_of = np.argsort(self.order)
        self.label = label[example[self.order]].astype(float)
        self.ids = [ids[i] for i in example[self.order]]
        self.blocks = -(-n // BLOCK)

        # For the votes: each example's terms, weighted by their dependence on the label too.
        self.own_start, self.own_term, self.own_weight = np.searchsorted(row, np.arange(n + 1)), term.astype(np.int32, copy=False), weight * self.factor[term]
        self.own_weight /= np.sqrt(np.bincount(row, self.own_weight * self.own_weight, n)).astype(np.float32)[row]

        place = self.place_of.astype(np.int32)[row]
        del row
        often = np.flatnonzero(np.bincount(term, minlength=len(idf)) > FREQUENT * n)
        self.line = np.full(len(idf), -1, np.int32)
        self.line[often] = np.arange(len(often))
        dense = self.line[term] >= 0
        self.frequent = np.zeros((self.blocks, len(often), BLOCK), np.float32)
        self.frequent[place[dense] // BLOCK, self.line[term[dense]], place[dense] % BLOCK] = weight[dense]
        self.frequent_most = np.ascontiguousarray(self.frequent.max(axis=2, initial=0).T)
        term, place, weight = term[~dense], place[~dense], weight[~dense]
        order = np.argsort(term.astype(np.int64) * n + place)
        term, self.place, self.weight = term[order], place[order], weight[order]
        del order, place, weight
        # A list's entries are its blocks, each with its postings and their largest weight.
        block = self.place // BLOCK
        first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (block[1:] != block[:-1]))[:len(term)])
        self.entry_block, self.entry_start = block[first], np.append(first, len(term)).astype(np.int32)
        self.entry_most = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.start = np.searchsorted(term[first], np.arange(len(idf) + 1))

    def nearest(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, unknown: np.ndarray,
                without: np.ndarray | None = None) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
        """For texts numbered from 0, places and cosines of the nearest examples, nearest first; and how many blocks were visited.

        ``unknown`` is the squared length of each text in terms of no example, and ``without``
        the place of an example to leave out.  Ties go to the example that comes first by id.
        """
        n = len(unknown)
        weight = (1 + np.log(count)) * self.idf[term]
        weight = (weight / np.sqrt(np.bincount(text, weight**2, n) + unknown)[text]).astype(np.float32)
        dense = self.line[term] >= 0
        lines = np.zeros((n, len(self.frequent_most)), np.float32)
        lines[text[dense], self.line[term[dense]]] = weight[dense]
        text, term, weight = text[~dense], term[~dense], weight[~dense]
        size = self.start[term + 1] - self.start[term]
        entry, text, weight = ranges(self.start[term], size), np.repeat(text, size), np.repeat(weight, size)
        bound = lines @ self.frequent_most + np.bincount(
            text * self.blocks + self.entry_block[entry], weight * self.entry_most[entry], n * self.blocks).reshape(n, -1)
        found = np.zeros((n, self.blocks, BLOCK), np.float32)

        def visit(chosen: np.ndarray) -> None:
            for block in np.flatnonzero(chosen.any(axis=0)):
                at = np.flatnonzero(chosen[:, block])
                found[at, block] = lines[at] @ self.frequent[block]
            met = np.flatnonzero(chosen[text, self.entry_block[entry]])
            first = self.entry_start[entry[met]]
            size = self.entry_start[entry[met] + 1] - first
            done = np.append(0, np.cumsum(size))[np.searchsorted(text[met], np.arange(n + 1))]
            for some in np.split(np.arange(n), np.flatnonzero(np.diff(done[1:] // POSTINGS)) + 1):
                a, b = np.searchsorted(text[met], [some[0], some[-1] + 1])
                posting, at = ranges(first[a:b], size[a:b]), met[a:b]
                cell = np.repeat((text[at] - some[0]) * (self.blocks * BLOCK), size[a:b]) + self.place[posting]
                rows = found[some[0]:some[-1] + 1]
                rows += np.bincount(cell, np.repeat(weight[at], size[a:b]) * self.weight[posting], rows.size).reshape(rows.shape)
            if without is not None:
                found.reshape(n, -1)[np.arange(n), without] = 0

        best = min(FIRST_BLOCKS, self.blocks)
        promising = np.argpartition(-bound, best - 1, axis=1)[:, :best]
        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, promising, True, axis=1)
        visit(first)
        reached = np.take_along_axis(found, promising[:, :, None], 1).reshape(n, -1)
        reached = np.partition(reached, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]
        more = ~first & (bound > 0) & (bound >= reached[:, None] - ROUNDING)
        visit(more)
        return [self._nearest_of(x, least) for x, least in zip(found.reshape(n, -1), reached)], int(first.sum() + more.sum())

    def _nearest_of(self, cosines: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The nearest places and their cosines, nearest first, if enough have ``least``."""
        places = np.flatnonzero(cosines >= least) if least > 0 else np.flatnonzero(cosines)
        places = places[np.lexsort((self.order[places], -cosines[places]))[:NEIGHBOURS]]
        return places, cosines[places]

    def votes(self, text: np.ndarray, term: np.ndarray, count: np.ndarray, near: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """For each text, the share of label 1 among its neighbours; -1 without any.

        Each counts with its squared cosine to the text, with weights that grow with a term's dependence on the label.
        """
        shares, bounds = np.full(len(near), -1.0), np.searchsorted(text, np.arange(len(near) + 1))
        strong = ((1 + np.log(count)) * self.idf[term] * self.factor[term]).astype(np.float32)
        vector = np.zeros(len(self.idf), np.float32)
        for i, (places, _) in enumerate(near):
            if len(places):
                mine = slice(bounds[i], bounds[i + 1])
                vector[term[mine]] = strong[mine]
                own = self.order[places]
                size = self.own_start[own + 1] - self.own_start[own]
                at = ranges(self.own_start[own], size)
                weight = np.add.reduceat(vector[self.own_term[at]] * self.own_weight[at], np.cumsum(size) - size).astype(float)**2
                shares[i] = (weight * self.label[places]).sum() / weight.sum()
                vector[term[mine]] = 0
        return shares


def _example_terms(sample: DataFrame) -> tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and labels of the examples, and the example, hash and count of each of their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for _, offsets, data in text_slices(batch.column("text")):
                row, term = terms(data, offsets)
                bounds = np.searchsorted(row, np.arange(len(offsets)))
                for a, b in zip(bounds, bounds[1:]):
                    unique, n = np.unique(term[a:b], return_counts=True)
                    found.append(unique.view(np.int64))
                    counts.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))],
                ["doc_id", "label", "terms", "counts"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = sample.select("doc_id", "label", "text").mapInArrow(
        count, f"doc_id {kind}, label int, terms array<long>, counts array<int>").toArrow()
    # Arrow's flat arrays are used as they are, since millions of terms come together here.
    rows = rows.take(pc.sort_indices(rows["doc_id"])).combine_chunks()
    if not len(rows):
        return [], np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int)
    ids, first, example = np.unique(rows["doc_id"].to_numpy(), return_index=True, return_inverse=True)
    label = rows["label"].to_numpy()[first]
    example = np.repeat(example.astype(np.int32), pc.list_value_length(rows["terms"]).to_numpy())
    term, n = (pc.list_flatten(rows[c]).to_numpy() for c in ("terms", "counts"))
    term = term.view(np.uint64)
    if len(ids) < len(rows):
        # An id with several rows counts each term as often as the row that has it most.
        order = np.lexsort((-n, term, example))
        example, term, n = example[order], term[order], n[order]
        new = np.append(True, (example[1:] != example[:-1]) | (term[1:] != term[:-1]))[:len(term)]
        example, term, n = example[new], term[new], n[new]
    return ids.tolist(), label, example, term, n


def label_factor(row: np.ndarray, term: np.ndarray, label: np.ndarray, terms: int) -> np.ndarray:
    """For each term, 1 or more: how much its presence depends on the label, by its chi-square."""
    n, one = np.bincount(term, minlength=terms), np.bincount(term, label[row], terms)
    share = label.mean()
    return 1 + (one - n * share)**2 / (n * share * (1 - share) * np.maximum(1 - n / len(label), 1 / len(label))) / DEPENDENCE


def _document_frequencies(docs: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each of the terms occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, rows = np.zeros(len(known), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, _, term, _, _ in _term_frequencies(batch.column("text"), known):
                n += np.bincount(term, minlength=len(known))
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, found)), pa.array(np.append(rows, n[found]))], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(known) + 1, np.int64)
    n[found["term"].to_numpy() + 1] = found["n"].to_numpy()
    return n[1:], int(n[0])


class Model:
    """Index and calibration; everything in it is bounded by the sample's settings."""

    def __init__(self, docs: DataFrame, labels: DataFrame, label: str, per_class: int = EXAMPLES):
        self.index = None
        sample, weights = labelled_sample(docs, labels, label, per_class)
        sample = stored(sample)
        ids, label_of, row, term, count = _example_terms(sample)
        if len(np.unique(label_of)) < 2 or not len(term):
            self.no_evidence = 0.5
            return
        terms = np.unique(term)
        term = np.searchsorted(terms, term).astype(np.int32)
        frequency, total = _document_frequencies(docs, terms)
        idf = np.log((1 + total) / (1 + frequency)) + 0.1
        self.unknown = (np.log((1 + total) / 2) + 0.1)**2
        index = Index(row, term, count, idf, label_of, ids, label_factor(row, term, label_of, len(idf)), terms)
        del row, term, count
        self.index = docs.sparkSession.sparkContext.broadcast(index)
        # Each example is judged by the others.
        place = {x: i for i, x in enumerate(index.ids)}
        votes = np.full(len(place), -1.0)
        for doc_id, vote in self._example_votes(sample).collect():  # at most 2 * per_class rows, but for repeated ids
            if doc_id in place:
                votes[place[doc_id]] = max(votes[place[doc_id]], vote)
        heard, known = votes >= 0, index.label
        self.calibration = Calibration(votes[heard], known[heard], np.where(known > 0, weights[1], weights[0])[heard])
        silent = np.bincount(label_of, minlength=2) - np.bincount(known[heard].astype(int), minlength=2)
        self.no_evidence = (silent[1] * weights[1] + 0.5) / (silent[1] * weights[1] + silent[0] * weights[0] + 1)

    def _example_votes(self, sample: DataFrame) -> DataFrame:
        """doc_id and vote of the examples."""

        def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place = {x: i for i, x in enumerate(self.index.value.ids)}
            for batch in batches:
                # An example without terms has no place; it can't be near any text, so any place serves.
                own = np.array([place.get(x, 0) for x in batch.column("doc_id").to_pylist()])
                votes = np.concatenate([np.zeros(0), *[v for _, v, _ in self._judged(batch.column("text"), own)]])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(votes)], ["doc_id", "vote"])

        kind = sample.schema["doc_id"].dataType.simpleString()
        return sample.select("doc_id", "text").mapInArrow(vote, f"doc_id {kind}, vote double")

    def _judged(self, texts: pa.Array, own: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, list]]:
        """For runs of texts: the first row, the votes, and the nearest examples; ``own`` are places to leave out."""
        index = self.index.value
        for first, row, term, count, unknown in _term_frequencies(texts, index.terms):
            for start in range(0, len(unknown), BATCH):
                a, b = np.searchsorted(row, [start, start + BATCH])
                text, rest = row[a:b] - start, self.unknown * unknown[start:start + BATCH]
                near, _ = index.nearest(text, term[a:b], count[a:b], rest,
                                        None if own is None else own[first + start:first + start + len(rest)])
                yield first + start, index.votes(text, term[a:b], count[a:b], near), near

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        """Calibrated scores, and the three nearest examples of each text."""
        scores, evidence = np.full(len(texts), self.no_evidence), [[] for _ in range(len(texts))]
        if self.index is None:
            return scores, evidence
        index = self.index.value
        for first, votes, found in self._judged(texts):
            heard = np.flatnonzero(votes >= 0)
            scores[first + heard] = self.calibration(votes[heard])
            for at, (places, cosines) in enumerate(found, first):
                evidence[at] = [{"doc_id": index.ids[p], "label": int(index.label[p]), "cosine": c}
                                for p, c in zip(places[:3].tolist(), cosines[:3].tolist())]
        return scores, evidence


def toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = EXAMPLES) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and toxicity_evidence (nearest examples: doc_id, label, cosine).

    Input columns of these names give way.  ``labels`` has doc_id and the label, 0 or 1; pass
    only the rows to learn from.
    """
    model = Model(docs, labels, label, per_class)
    kept = [c for c in docs.columns if c.lower() not in ("toxicity", "toxicity_evidence")]
    text = kept.index("text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    evidence = f"array<struct<doc_id: {kind}, label: int, cosine: double>>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = model.score(batch.column(text))
            near = pa.struct([("doc_id", batch.schema.field(kept.index("doc_id")).type), ("label", pa.int32()), ("cosine", pa.float64())])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(found, pa.list_(near))],
                                             [*kept, "toxicity", "toxicity_evidence"])

    schema = docs.select([F.col(f"`{c}`") for c in kept]).withColumns(
        {"toxicity": F.lit(0.0), "toxicity_evidence": F.lit(None).cast(evidence)}).schema
    return docs.select([F.col(f"`{c}`") for c in kept]).mapInArrow(score, schema)
