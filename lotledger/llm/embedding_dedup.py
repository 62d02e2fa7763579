"""Near copies among embeddings: links of high cosine, and the groups they form.

Each table cuts space with random hyperplanes through the origin, and a vector's bucket is the
signs of its products with them.  Close vectors are seldom parted by a plane, so with several
tables they share a bucket in at least one: with the wanted share of pairs at the threshold
itself, and of closer pairs more.  All vectors of a bucket are compared by their cosines, in blocks.
A pair that meets in several tables counts in the first.

Groups of near copies can be large, so pairs never leave a task.  It passes on one row for each
vector of a bucket: how many vectors link to it there, and the smallest vector that the links
of this bucket lead it to.  These rows give the components.  A bucket with many vectors is cut
into parts, and each two of them are compared in a task of their own.

Planes grow with the logarithm of the number of vectors, so that a bucket's size does not grow; a table small
enough for one bucket is compared whole.  Equal vectors are compared once and count for all
their rows.

Results by case: vectors that are null, empty or zero, hold null or non-finite entries, or are of another
length than most link with nothing; repeated rows are rows of their own that link with each
other; null ids take part but name a component only if it has no other; an empty table gives an
empty table.  Vectors are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .frames import sized, stored
from .nearest import matrix

#: Vectors in a bucket, about.
BUCKET = 1000
#: Vectors of a bucket from which on it is cut into parts of about this size.
PART = 4096
#: Rows whose cosines with a part are held at a time.
BLOCK = 256


def tables_needed(cosine: float, planes: int, recall: float) -> int:
    """Tables in which a pair of this cosine shares a bucket at least once, with probability ``recall``."""
    together = (1 - math.acos(min(max(cosine, -1.0), 1.0)) / math.pi)**planes
    return 1 if together >= recall else math.ceil(math.log(1 - recall) / math.log(1 - together))


def linked(a: np.ndarray, b: np.ndarray, codes_a: np.ndarray, codes_b: np.ndarray, table: int, cosine: float,
           same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and in ``b`` of unit vectors that link and share no bucket before ``table``.

    With ``same``, both are the same vectors and each pair comes once.
    """
    for first in range(0, len(a), BLOCK):
        near = a[first:first + BLOCK] @ b.T >= cosine
        if same:
            near &= np.arange(first, first + len(near))[:, None] < np.arange(len(b))
        i, j = np.nonzero(near)
        i += first
        fresh = np.ones(len(i), bool)
        for earlier in range(table):
            fresh &= codes_a[i, earlier] != codes_b[j, earlier]
        yield i[fresh], j[fresh]


def joined(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked places the same, smallest root; ``i`` is sorted."""
    starts = np.flatnonzero(np.append(True, i[1:] != i[:-1])[:len(i)])
    for a, b in zip(starts, np.append(starts[1:], len(i))):
        met = np.append(roots[j[a:b]], roots[i[a]])
        if (met != met[0]).any():
            roots[np.isin(roots, met)] = met.min()


def near_links(entries: DataFrame, total: int, size: int, cosine: float, recall: float) -> DataFrame:
    """k, n, root for vectors with links, several rows each: rows linked to k, and a vector that these links lead to.

    ``entries`` holds different vectors: k (key), v (``size`` numbers), copies (rows that have it).
    """
    planes = max(math.ceil(math.log2(total / BUCKET)), 0)
    tables = tables_needed(cosine, planes, recall)
    normals = np.random.default_rng(planes).normal(size=(size, tables * planes))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 2000) for b in batches for i in range(0, b.num_rows, 2000)):
            v = matrix(batch.column("v"))
            bits = (v @ normals > 0).reshape(len(v), tables, planes)
            codes = (bits << np.arange(planes)).sum(2).astype(np.int64)
            kind = "<f4" if pa.types.is_float32(batch.column("v").type.value_type) else "<f8"
            yield pa.RecordBatch.from_arrays(
                [batch.column("k"), batch.column("copies"), pa.array([x.tobytes() for x in v.astype(kind)], pa.binary()),
                 pa.array([x.tobytes() for x in codes.astype("<u4")], pa.binary()),
                 pa.array((np.arange(tables) << 32 | codes).tolist(), pa.list_(pa.int64()))], ["k", "copies", "v", "codes", "buckets"])

    signed = stored(entries.select("k", "copies", "v").mapInArrow(sign, "k long, copies long, v binary, codes binary, buckets array<long>"))
    large = signed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().where(F.col("count") > PART).select(
        "bucket", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    spread = signed.select("k", "copies", "v", "codes", F.explode("buckets").alias("bucket")).join(sized(stored(large)), "bucket", "left")
    own = F.pmod(F.hash("k"), F.coalesce("parts", F.lit(1)))
    meets = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = spread.withColumn("own", own).withColumn("other", meets).select(
        "k", "copies", "v", "codes", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        k, copies, own = (rows[c].to_numpy() for c in ("k", "copies", "own"))
        raw = b"".join(rows["v"].to_pylist())
        v = np.frombuffer(raw, "<f4" if len(raw) == 4 * size * len(k) else "<f8").reshape(len(k), size).astype(float)
        v /= np.abs(v).max(1, keepdims=True)  # so that squares neither vanish nor overflow
        v /= np.sqrt((v**2).sum(1, keepdims=True))
        codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), "<u4").reshape(len(k), tables)
        low, high, table = rows["low"][0].as_py(), rows["high"][0].as_py(), rows["bucket"][0].as_py() >> 32
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        n, roots = np.zeros(len(k), np.int64), np.arange(len(k))
        for i, j in linked(v[a], v[b], codes[a], codes[b], table, cosine, low == high):
            i, j = a[i], b[j]
            n += np.bincount(i, copies[j], len(k)).astype(np.int64) + np.bincount(j, copies[i], len(k)).astype(np.int64)
            joined(roots, i, j)
        found = np.flatnonzero(n)
        return pa.table({"k": k[found], "n": n[found], "root": k[roots[found]]})

    return dealt.groupBy("bucket", "low", "high").applyInArrow(compare, "k long, n long, root long")


def link_near_vectors(rows: DataFrame, cosine: float = 0.9, recall: float = 0.999, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row: its id, n_links (other rows whose vectors have at least this cosine with its own),
    component_id (the smallest id that links lead to, its own included) and kept (whether that is its own)."""
    v = F.col(vector)
    fine = F.expr(f"size(`{vector}`) > 0 AND forall(`{vector}`, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity')) "
                  f"AND exists(`{vector}`, c -> c != 0)")
    # Adding 0 turns -0.0 into 0.0, so that equal vectors have equal hashes.
    plain = F.when(fine, F.transform(v, lambda c: c + F.lit(0).cast(rows.schema[vector].dataType.elementType)))
    used = rows.select(F.col(id_column).alias("id"), plain.alias("v")).withColumn("k", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    common = used.where("v IS NOT NULL").groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    entries = stored(used.where(F.size("v") == size).groupBy("k").agg(F.first("v").alias("v"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("least")))
    found = stored(near_links(entries, max(entries.count(), 1), size, cosine, recall))
    links = found.groupBy("k").agg(F.sum("n").alias("n"))
    group = components(found.where("k != root").select(F.col("k").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "k")
    grouped = stored(entries.select("k", "copies", "least").join(links, "k", "left").join(group, "k", "left").select(
        "k", "least", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "k").alias("component")))
    smallest = stored(grouped.groupBy("component").agg(F.min("least").alias("component_id")))
    per_vector = stored(grouped.join(smallest, "component").select("k", "n_links", "component_id"))
    alone = F.col("v").isNull() | (F.size("v") != size)
    result = stored(used.where(~alone).select("id", "k")).join(per_vector, "k").select("id", "n_links", "component_id").unionByName(
        used.where(alone).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return result.select(F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
