"""Approximate nearest neighbours by inner product in a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into its leaf.  A query
visits leaves best bin first: a priority queue holds the tree's open nodes by their distance
from the query, and whenever its nearest node is a leaf, that leaf is next.  How many leaves
to visit is calibrated: for some of the queries the exact neighbours are found among all
vectors, and visits widen until the wanted share of these lies in visited leaves.

Vectors get one more component that makes them equally long; the largest inner product is
then the smallest distance.  Equal vectors are one entry with its smallest ids, which are all
that a result can hold, so a very common vector costs as much as any other.  Neighbouring
leaves are searched together in blocks, from which a query takes its best only once; large
leaves fill several blocks, and many queries come in several parts.

Results by case: vectors that are null, zero or of another length than most, that hold null or
non-finite components, or have no id take no part; repeated rows count once; ties go to the
smaller id; with fewer candidates than asked for, all are returned; an empty table gives an empty table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import stored

SAMPLE = 20_000  # vectors that the tree is fitted on, at most
LEAF = 400  # vectors in a leaf, about, while the sample is large enough for so many leaves
BRANCHES = 8
BLOCK = 8000  # vectors that one task searches at a time, about
VISITORS = 20_000  # queries that one task puts to a block, at most
TRIALS = 200  # queries that calibrate the number of visits, at most


class Tree:
    """Nodes with their centres; the children of a node are the k-means clusters of its sample."""

    def __init__(self, sample: np.ndarray, longest: float, leaves: int):
        self.longest = longest
        self.children: list[np.ndarray] = []
        self.leaf: list[int] = []
        self.centres: list[np.ndarray] = []
        self.leaves = 0
        points = self.lengthened(sample)
        self._grow(points, points.mean(0) if len(points) else np.zeros(sample.shape[1] + 1), max(len(points) // max(leaves, 1), 8))
        self.centre = np.array(self.centres)

    def lengthened(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(self.longest**2 - (x**2).sum(1, keepdims=True), 0))])

    def _grow(self, points: np.ndarray, centre: np.ndarray, size: int) -> int:
        node = len(self.centres)
        self.centres.append(centre)
        self.children.append(np.zeros(0, int))
        self.leaf.append(-1)
        parts = self._cluster(points) if len(points) > size else []
        if len(parts) < 2:
            self.leaf[node] = self.leaves
            self.leaves += 1
        else:
            self.children[node] = np.array([self._grow(p, p.mean(0), size) for p in parts])
        return node

    @staticmethod
    def _cluster(points: np.ndarray, rounds: int = 8) -> list[np.ndarray]:
        centres = points[np.random.default_rng(len(points)).choice(len(points), min(BRANCHES, len(points)), replace=False)]
        for _ in range(rounds):
            near = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
            centres = np.array([points[near == c].mean(0) for c in range(len(centres)) if (near == c).any()])
        near = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        return [points[near == c] for c in range(len(centres)) if (near == c).any()]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every node on the way down."""
        points, out, open_nodes = self.lengthened(x), np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            below = self.children[node]
            if not len(below):
                out[rows] = self.leaf[node]
                continue
            c = self.centre[below]
            near = ((c**2).sum(1) - 2 * points[rows] @ c.T).argmin(1)
            open_nodes += [(int(child), rows[near == i]) for i, child in enumerate(below) if (near == i).any()]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a query, best bin first."""
        q = np.append(query * (self.longest / max(np.linalg.norm(query), 1e-300)), 0)
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not len(below):
                found.append(self.leaf[node])
                continue
            c = self.centre[below]
            for distance, child in zip(((c - q) ** 2).sum(1).tolist(), below.tolist()):
                heapq.heappush(queue, (distance, child))
        return found


def matrix(column) -> np.ndarray:
    """A column of equally long lists as float64 rows."""
    return np.array(column.tolist(), np.float64) if len(column) else np.zeros((0, 1))


def best(queries: np.ndarray, leaves: list, vectors: np.ndarray, rows_of: dict[int, np.ndarray], ids: list,
         most: int) -> Iterator[tuple[int, list[tuple[float, int, int]]]]:
    """For each query: the ``most`` best (-inner product, id, row) in its leaves, where a row has several ids."""
    # Products are taken again below, each in the same way; until then, all that may tie with the last one wanted stay.
    rounding = 1e-12 * np.sqrt((queries**2).sum(1) * (vectors**2).sum(1).max(initial=0))
    for first in range(0, len(queries), 256):
        part, asked, near_enough = queries[first:first + 256], leaves[first:first + 256], rounding[first:first + 256]
        owner, leaf = np.repeat(np.arange(len(part)), [len(x) for x in asked]), np.concatenate(asked)
        near = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for one in np.unique(leaf).tolist():
            who, rows = owner[leaf == one], rows_of.get(one, np.zeros(0, int))
            if len(rows):
                rough = part[who] @ vectors[rows].T
                last = np.partition(rough, len(rows) - min(most, len(rows)), axis=1)[:, len(rows) - min(most, len(rows))]
                i, j = np.nonzero(rough >= (last - near_enough[who])[:, None])
                near.append((who[i], rows[j], rough[i, j]))
        who, row, rough = (np.concatenate(x) for x in zip(*near))
        order = np.lexsort((-rough, who))
        who, row, rough = who[order], row[order], rough[order]
        bounds = np.searchsorted(who, np.arange(len(part) + 1))
        last = rough[np.minimum(bounds[who] + most, bounds[who + 1]) - 1]
        kept = rough >= last - near_enough[who]
        who, row = who[kept], row[kept]
        exact, bounds = (part[who] * vectors[row]).sum(1).tolist(), np.searchsorted(who, np.arange(len(part) + 1)).tolist()
        row = row.tolist()
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            yield first + i, heapq.nsmallest(most, ((-s, x, r) for s, r in zip(exact[a:b], row[a:b]) for x in ids[r]))


def deal_leaves(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The first block of each leaf and how many it fills; leaves that follow each other share a block while there is room."""
    out, block, room = {}, -1, 0
    for leaf, n in sorted(sizes.items()):
        fills = max(-(-n // BLOCK), 1)
        if fills > 1 or n > room:
            block, room = block + 1, BLOCK
        out[leaf] = (block, fills)
        block, room = block + fills - 1, room - n
    return out


def _usable(rows: DataFrame, is_query: Column, id_column: str, vector: str) -> DataFrame:
    """id (long), asked (whether it is a query), v (doubles) and k (hash of v) of the rows that take part, each once."""
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    fine = rows.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asked"), v.alias("v")).where(
        F.col("id").isNotNull() & F.expr("size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x != 0)"))
    sizes = fine.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    # Adding 0 turns -0.0 into 0.0, so that equal vectors have equal hashes.
    return fine.where(F.size("v") == (sizes["n"] if sizes else 0)).select("id", "asked", F.expr("transform(v, x -> x + 0.0D)").alias("v")).withColumn(
        "k", F.xxhash64("v")).dropDuplicates(["id", "k"])


def _smallest(rows: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group; each task passes on no more than that."""
    return rows.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("_rank") <= most).drop("_rank")


def nearest(rows: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, id_column: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), the neighbour's id and score (inner product) for the rows that ``is_query`` marks."""
    used = stored(_usable(rows, is_query, id_column, vector))
    queries = used.where("asked")
    entries = stored(_smallest(used, "k", [F.col("id")], k + 1).groupBy("k").agg(F.first("v").alias("v"), F.sort_array(F.collect_list("id")).alias("ids")))
    total, longest = entries.agg(F.count(F.lit(1)), F.max(F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + x * x))"))).first()
    schema = f"query_id long, rank int, {id_column} long, score double"
    if not total:
        return rows.sparkSession.createDataFrame([], schema)
    by_hash = [F.hash("k"), F.col("k")]
    tree = Tree(matrix(entries.orderBy(*by_hash).limit(SAMPLE).select("v").toPandas()["v"]), longest, -(-total // LEAF))
    asked = stored(_smallest(queries, "k", [F.col("id")], 1).select("k", "v"))
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    # Calibration: exact neighbours of some queries, and how far down their visits these lie.
    trials = matrix(asked.orderBy(*by_hash).limit(TRIALS).select("v").toPandas()["v"])

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = matrix(batch["v"])
            leaf = shared.value.leaf_of(vectors)
            found = [(q, -s, leaf[r]) for q, top in best(trials, [[0]] * len(trials), vectors, {0: np.arange(len(vectors))}, batch["ids"].tolist(), k)
                     for s, _, r in top]
            yield pd.DataFrame(found, columns=["query", "score", "leaf"])

    if not len(trials):
        return rows.sparkSession.createDataFrame([], schema)
    truth = _smallest(entries.select("v", "ids").mapInPandas(exact, "query long, score double, leaf long"), "query",
                      [F.desc("score"), F.col("leaf")], k).toPandas()
    order = [np.argsort(tree.visits(q, tree.leaves)) for q in trials]
    depth = np.sort([order[q][leaf] for q, leaf in zip(truth["query"], truth["leaf"])])
    visits = int(depth[min(int(np.ceil(recall * len(depth))), len(depth)) - 1]) + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=shared.value.leaf_of(matrix(batch["v"])))

    placed = stored(entries.mapInPandas(place, "k long, v array<double>, ids array<long>, leaf long"))
    blocks = deal_leaves({r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()})  # one row a leaf
    block_of = rows.sparkSession.createDataFrame([(leaf, *x) for leaf, x in blocks.items()], "leaf long, first long, fills long")
    parts = -(-asked.count() // VISITORS)
    dealt = placed.join(F.broadcast(block_of), "leaf").select(
        "leaf", (F.col("first") + F.pmod("k", "fills")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "v", "ids")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A query is copied to each block that holds leaves of its, so few are handed on at a time.
        for batch in (b.iloc[i:i + 100] for b in batches for i in range(0, len(b), 100)):
            to: list[dict[int, list[int]]] = [{} for _ in range(len(batch))]
            for q, leaves in zip(matrix(batch["v"]), to):
                for leaf in shared.value.visits(q, visits):
                    first, fills = blocks.get(leaf, (0, 0))
                    for b in range(first, first + fills):
                        leaves.setdefault(b, []).append(leaf)
            out = batch.loc[batch.index.repeat([len(t) for t in to])].reset_index(drop=True)
            yield out.assign(block=[b for t in to for b in t], leaves=[x for t in to for x in t.values()], part=out["k"] % parts)

    def search(visitors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(visitors) or not len(block):
            return pd.DataFrame({"k": [], "id": [], "score": []}).astype({"k": "int64", "id": "int64"})
        keys = visitors["k"].tolist()
        near = best(matrix(visitors["v"]), visitors["leaves"].tolist(), matrix(block["v"]), block.groupby("leaf").indices,
                    block["ids"].tolist(), k + 1)
        return pd.DataFrame([(keys[q], x, -s) for q, top in near for s, x, _ in top], columns=["k", "id", "score"]).astype(
            {"k": "int64", "id": "int64", "score": "float64"})

    found = asked.mapInPandas(visit, "k long, v array<double>, block long, leaves array<long>, part int").groupBy("block", "part").cogroup(
        dealt.groupBy("block", "part")).applyInPandas(search, "k long, id long, score double")
    results = stored(_smallest(found, "k", [F.desc("score"), F.col("id")], k + 1).groupBy("k").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))).alias("near")))
    own = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return queries.select(F.col("id").alias("query_id"), "k").join(results, "k").select("query_id", F.posexplode(own).alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias(id_column), (-F.col("x.s")).alias("score"))
