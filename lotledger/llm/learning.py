"""What the trained scorers share: bounded samples of labelled documents, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row is in, by the CRC-32 of its id as text; null for a null id."""
    return F.crc32(F.col(column).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """Labelled documents, at most ``per_class`` of each label, and how many labelled rows each stands for.

    The rows are those with the smallest hashes of their ids.  An id labelled more than once
    counts with its largest label; null labels and ids are left out.  Returns doc_id, text, label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id", F.lit("sample"))
    taken = [known.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    weights = {c: n / min(n, per_class) for c, n in sizes.items()}
    # At most 2 * per_class pairs of an id and a label.
    return docs.select("doc_id", "text").join(F.broadcast(taken[0].union(taken[1])), "doc_id"), weights


class Calibration:
    """Monotone map from a raw score to the share of label 1 among labelled rows with such scores."""

    def __init__(self, raw: np.ndarray, label: np.ndarray, weight: np.ndarray):
        order = np.argsort(raw, kind="stable")
        blocks: list[list[float]] = []  # weight of label 1, weight, weighted sum of raw scores
        for x, y, w in zip(raw[order].tolist(), label[order].tolist(), weight[order].tolist()):
            blocks.append([w * y, w, w * x])
            # Neighbours that would fall are pooled, and so are equal scores.
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        # One row of each label is added to every block, so that no score is quite 0 or 1.
        unit = float(np.mean(weight)) if len(weight) else 1.0
        self.at = np.array([b[2] / b[1] for b in blocks]) if blocks else np.zeros(1)
        self.share = np.array([(b[0] + unit / 2) / (b[1] + unit) for b in blocks]) if blocks else np.full(1, 0.5)

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.at, self.share)
