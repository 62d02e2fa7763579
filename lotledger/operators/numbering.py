"""Distributed row numbering and reliable lineage cuts.

``row_number()`` over a window with no partition (or over a partition that holds a third of
the table) runs in one task.  :func:`number_rows` numbers rows in a total order using a
range partitioning instead: every task numbers its own contiguous slice, and a small table
of per-slice counts (one row per slice, or per slice and group) gives each slice its offset.
A hot group is spread over many slices, so no task holds more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's shared ``spark.checkpoint.dir``; it must be set by whoever runs the job."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    shared = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not shared:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(shared)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must all see exactly the same rows (partition assignment
    and numbering are not recomputed if an executor is lost).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame,
    order_by: list,
    group_by: list[str] | tuple = (),
    name: str = "row_number",
    slices: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows by ``order_by`` within each ``group_by`` group.

    The order must be total (no ties) for the numbering to be deterministic.  Rows are spread
    over ``slices`` range partitions (default: the session's shuffle partitions), so no task
    holds more than its slice even when one group is a third of the rows.  A null group is a
    group like any other.
    """
    spark = df.sparkSession
    group_by = list(group_by)
    keys = _as_cols(group_by) + _as_cols(order_by)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        # monotonically_increasing_id is (slice << 33) + position within the slice, in sorted order.
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_slice").cast("bigint"), 33))
    )
    tagged = reliable_checkpoint(tagged)
    if not group_by:
        counts = tagged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
        # One row per slice: bounded by the slice count, so it is broadcast.
        offsets = counts.select(
            "_slice", (F.sum("_n").over(Window.orderBy("_slice")) - F.col("_n")).alias("_offset")
        )
        out = tagged.join(F.broadcast(offsets), "_slice").withColumn(
            name, F.col("_offset") + F.col("_pos") + 1
        )
        return out.drop("_slice", "_pos", "_offset")
    # One row per slice and group in it: groups meet their own few rows again, null keys included.
    names = [f"_group_{i}" for i in range(len(group_by))]
    per = tagged.groupBy("_slice", *[F.col(g).alias(n) for g, n in zip(group_by, names)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(*names).orderBy("_slice")
    per = per.select(F.col("_slice").alias("_of_slice"), *names, "_first", (F.sum("_n").over(w) - F.col("_n")).alias("_offset"))
    same = F.col("_slice") == F.col("_of_slice")
    for g, n in zip(group_by, names):
        same = same & F.col(g).eqNullSafe(F.col(n))
    out = tagged.join(per, same).withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
    return out.drop("_slice", "_pos", "_offset", "_first", "_of_slice", *names)
