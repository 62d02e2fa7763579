"""Quality of documents from their lines, labelled good or bad by a linear-chain random field.

Each line is described by shares of its bytes and words, cut into bins, and by the same bins
of the lines before and after it.  A conditional random field over the lines of a document
turns them into the probability that a line is good, given the whole text (forward-backward).
The mean over the lines, each counting by its length, is the document's quality; it is
calibrated on the labelled documents.

Only documents are labelled.  Training takes every line of a good document as good.  In a bad
one it starts with all lines bad, then keeps as bad those that the model finds so, and at
least the worst, and trains again.

Results by case: null, empty and blank texts have no lines and get the lowest calibrated
score; long texts count whole; repeated rows get equal scores; without labelled documents of
both kinds all scores are 0.5; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import with_results
from .learning import Calibration, labelled_sample
from .text_arrays import join_hashes, lines, lower_ascii, running_hash, span_hashes, text_slices, words

EXAMPLES = 3000  # labelled documents of each kind, at most
#: Upper ends of the bins of every share.
EDGES = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75])
BINS = len(EDGES) + 1
FEATURES = 9


def _share_of(kind: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(kind, dtype=np.int64))
    return (total[end] - total[start]) / np.maximum(end - start, 1)


def _kinds() -> np.ndarray:
    kinds = np.zeros((4, 256), bool)
    kinds[0, 65:91] = True  # capitals
    kinds[1, list(b"#*$%&|<>{}[]=_~^\\/@+")] = True  # symbols
    kinds[2, list(b"!?.,;:-'\"()")] = True  # punctuation
    kinds[3, 48:58] = True  # digits
    return kinds


KINDS = _kinds()


def line_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, number of rows, then row, length and bins (one column a feature) of each line with a word."""
    for first, offsets, data in text_slices(texts):
        row, start, end = lines(data, offsets)
        w_row, w_start, w_end = words(data, offsets)
        lo, hi = np.searchsorted(w_start, start), np.searchsorted(w_start, end)
        keep = hi > lo
        row, start, end, lo, hi = row[keep], start[keep], end[keep], lo[keep], hi[keep]
        shares = [_share_of(kind[data], start, end) for kind in KINDS]
        total = running_hash(lower_ascii(data))
        word = span_hashes(total, w_start, w_end)
        whole = span_hashes(total, start, end)

        def repeated(group: np.ndarray, value: np.ndarray) -> np.ndarray:
            """Whether the value occurred in the same group before."""
            order = np.lexsort((np.arange(len(value)), value, group))
            same = np.zeros(len(value), bool)
            same[order[1:]] = (value[order[1:]] == value[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
            return same

        n = max(len(word) - 2, 0)
        three = np.zeros(len(word), bool)
        three[:n] = repeated(w_row[:n], join_hashes(word[:n], word[1:n + 1], word[2:n + 2]))
        n_words = hi - lo
        shares += [
            _share_of(three, lo, hi),  # word triples seen before in the text
            repeated(row, whole).astype(float),  # the line seen before in the text
            np.clip((end - start) / n_words / 20, 0, 1),  # mean length of its words
            np.clip(np.log1p(n_words) / 8, 0, 1),  # number of words
            _share_of((w_end - w_start <= 2), lo, hi),  # very short words
        ]
        bins = np.stack([np.searchsorted(EDGES, s, "left") for s in shares], 1).astype(np.uint8)
        yield first, len(offsets) - 1, row, (end - start).astype(np.int64), bins


class Field:
    """A two-state linear-chain conditional random field; state 1 is good."""

    def __init__(self):
        self.own, self.before, self.after = (np.zeros((FEATURES, BINS)) for _ in range(3))
        self.step = np.zeros((2, 2))  # log weight of a line's state after that of the line before
        self.start = np.zeros(2)

    @staticmethod
    def _neighbours(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lines that have a line before them in the same document, and the position of each line in its document."""
        follows = np.append(False, row[1:] == row[:-1])[:len(row)]
        return np.flatnonzero(follows), np.arange(len(row)) - np.searchsorted(row, row)

    def marginals(self, row: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and that it and the line before have each pair of states."""
        n, each = len(row), np.arange(FEATURES)
        later, position = self._neighbours(row)
        score = self.own[each, bins].sum(1)
        score[later] += self.before[each, bins[later - 1]].sum(1)
        score[later - 1] += self.after[each, bins[later]].sum(1)
        emit = np.stack([np.zeros(n), np.clip(score, -30, 30)], 1)
        emit = np.exp(emit - emit.max(1, keepdims=True))
        move = np.exp(self.step)
        # All documents move on together: the lines at each position are one array.
        order = np.argsort(position, kind="stable")
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(position[order]) > 0)[:n]), n)
        forward, backward = np.empty((n, 2)), np.ones((n, 2))
        steps = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        for i, at in enumerate(steps):
            x = (np.exp(self.start) if i == 0 else forward[at - 1] @ move) * emit[at]
            forward[at] = x / x.sum(1, keepdims=True)
        for at in reversed(steps[1:]):
            x = (emit[at] * backward[at]) @ move.T
            backward[at - 1] = x / x.sum(1, keepdims=True)
        good = forward * backward
        pairs = forward[later - 1][:, :, None] * move * (emit[later] * backward[later])[:, None, :]
        return good[:, 1] / good.sum(1), pairs / pairs.sum((1, 2), keepdims=True)

    def fit(self, row: np.ndarray, bins: np.ndarray, good: np.ndarray, weight: np.ndarray, rounds: int = 120) -> None:
        """Raise the likelihood of the line labels by gradient steps (Adam), with a small penalty on large weights."""
        later, position = self._neighbours(row)
        cell = np.arange(FEATURES) * BINS + bins
        names = ("own", "before", "after", "step", "start")
        mean, square = ({k: np.zeros_like(getattr(self, k)) for k in names} for _ in range(2))
        total = weight.sum()

        def spread(cells: np.ndarray, error: np.ndarray) -> np.ndarray:
            return np.bincount(cells.ravel(), np.repeat(error, FEATURES), FEATURES * BINS).reshape(FEATURES, BINS)

        for i in range(1, rounds + 1):
            p, pairs = self.marginals(row, bins)
            error = (good - p) * weight
            seen = np.zeros_like(pairs)
            seen[np.arange(len(later)), good[later - 1].astype(int), good[later].astype(int)] = 1
            first = error[position == 0].sum()
            gradient = {"own": spread(cell, error), "before": spread(cell[later - 1], error[later]),
                        "after": spread(cell[later], error[later - 1]),
                        "step": ((seen - pairs) * weight[later][:, None, None]).sum(0), "start": np.array([-first, first])}
            for k in names:
                g = gradient[k] / total - 1e-4 * getattr(self, k)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                setattr(self, k, getattr(self, k) + 0.15 * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8))


def _quality(row: np.ndarray, length: np.ndarray, good: np.ndarray, n: int) -> np.ndarray:
    """Mean of the lines' probabilities by length; -1 for documents without lines."""
    total = np.bincount(row, length, n)
    return np.where(total > 0, np.bincount(row, length * good, n) / np.maximum(total, 1), -1.0)


class Model:
    """The trained field and its calibration; fitted on at most ``per_class`` documents of each label."""

    def __init__(self, docs: DataFrame, labels: DataFrame, label: str, per_class: int = EXAMPLES, passes: int = 3):
        sample, weights = labelled_sample(docs, labels, label, per_class)

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, n, row, length, bins in line_features(batch.column("text")):
                    bounds = np.searchsorted(row, np.arange(n + 1)).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("label").slice(first, n),
                         pa.array([length[a:b].astype("<i4").tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                         pa.array([bins[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["label", "length", "bins"])

        found = sample.select("label", "text").mapInArrow(features, "label int, length binary, bins binary").toPandas()
        self.field = Field() if found["label"].nunique() == 2 else None
        if not self.field:
            return
        found = found.sort_values(["bins", "length", "label"])  # the order of the partitions doesn't matter then
        truth = found["label"].to_numpy()
        length = np.frombuffer(b"".join(map(bytes, found["length"])), "<i4").astype(np.int64)
        bins = np.frombuffer(b"".join(map(bytes, found["bins"])), np.uint8).reshape(-1, FEATURES).astype(np.int64)
        row = np.repeat(np.arange(len(found)), [len(x) // 4 for x in found["length"]])
        weight = 1 / np.bincount(row, minlength=len(found))[row]  # documents count alike
        good = truth[row].astype(float)
        for i in range(passes):
            if i:
                p, _ = self.field.marginals(row, bins)
                worst = np.full(len(found), 2.0)
                np.minimum.at(worst, row, p)
                good = np.where(truth[row] == 1, 1.0, ((p > 0.5) & (p > worst[row])).astype(float))
            self.field.fit(row, bins, good, weight)
        raw = _quality(row, length, self.field.marginals(row, bins)[0], len(found))
        some = raw >= 0
        self.calibration = Calibration(raw[some], truth[some], np.where(truth == 1, weights[1], weights[0])[some])

    def score(self, texts: pa.Array) -> np.ndarray:
        if not self.field:
            return np.full(len(texts), 0.5)
        out = np.empty(len(texts))
        for first, n, row, length, bins in line_features(texts):
            out[first:first + n] = self.calibration(_quality(row, length, self.field.marginals(row, bins.astype(np.int64))[0], n))
        return out


def quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = EXAMPLES) -> DataFrame:
    """``docs`` with quality, 0 to 1; an input column of that name gives way.

    ``labels`` has doc_id and the label, 1 for good and 0 for bad; pass only the rows to learn from.
    """
    model = docs.sparkSession.sparkContext.broadcast(Model(docs, labels, label, per_class))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(model.value.score(pa.array(texts, pa.string(), from_pandas=True)))

    return with_results(docs, {"quality": score("text")})
