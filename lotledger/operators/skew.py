"""Joins of large tables in which a few keys, or missing keys, carry a large share of the rows.

A shuffle join sends every row of one key to one task, so a key holding a third of the
rows makes one task do a third of the work.  :func:`split_join` finds the hot keys first (keys
with more than ``share`` of all rows; there can be at most ``1 / share`` of them, so the set is
bounded), broadcasts their rows on the keyed side, and joins the hot rows of the large side
map-side where they already are.  All other rows take a normal shuffle join.  Rows without a
key match nothing, but a plain outer join still sends them all to one task;
:func:`join_known_keys` spreads them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys up to which a set of keys is broadcast (some tens of MB); larger sets are shuffled.
BROADCAST_KEYS = 500_000
#: Keys up to which their 64-bit hashes are broadcast, so that only rows that may match are shuffled.
BROADCAST_HASHES = 4_000_000


def hot_keys(big: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys of ``big`` holding more than ``share`` of its rows (at most ``1 / share`` keys)."""
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    least = counts.agg(F.greatest(F.sum("_n") * F.lit(share), F.lit(1.0)).alias("_least")).scalar()
    return counts.where(F.col("_n") > least).select(key)


def split_join(big: DataFrame, keyed: DataFrame, key: str, how: str = "inner", share: float = 0.01) -> DataFrame:
    """``big.join(keyed, key, how)`` with the hot keys of ``big`` joined by broadcast.

    ``keyed`` should hold few rows per key (a dimension or a table keyed on ``key``);
    ``how`` is ``inner`` or ``left``.  The broadcast side is the keyed rows of at most
    ``1 / share`` hot keys.
    """
    hot = F.broadcast(hot_keys(big, key, share).withColumn("_hot", F.lit(True)))
    tagged = big.join(hot, key, "left")
    hot_rows = tagged.where(F.col("_hot").isNotNull()).drop("_hot")
    cold_rows = tagged.where(F.col("_hot").isNull()).drop("_hot")
    hot_keyed = keyed.join(hot.drop("_hot"), key, "left_semi")
    return hot_rows.join(F.broadcast(hot_keyed), key, how).unionByName(cold_rows.join(keyed, key, how))


def join_known_keys(big: DataFrame, keyed: DataFrame, key: str, row_id: str) -> DataFrame:
    """``big.join(keyed, key, "left")`` for text keys that many rows of ``big`` lack.

    A row without a key is dealt out by its ``row_id``, behind a character that no key starts with.
    """
    dealt_by = F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col(row_id)))
    return big.join(keyed.withColumnRenamed(key, "_key"), dealt_by == F.col("_key"), "left").drop("_key")


def rows_with_keys(big: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` whose key is in ``keys``, filtered where they are read if the keys are few enough.

    With more keys, rows of hot keys are still filtered in place, and only the others are shuffled.
    """
    keys = keys.select(key)
    if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        return big.join(F.broadcast(keys), key, "left_semi")
    return split_join(big, keys.distinct(), key)


def filter_join(big: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """``big.join(keys, key, how)``, a ``left_semi`` or ``left_anti`` join that shuffles as little of ``big`` as it can.

    Few keys are broadcast.  Of more keys, the hashes are, and only rows that hash like a key are
    shuffled to be compared with it.  With still more keys, it is a plain join.
    """
    keys = keys.select(key)
    count = keys.limit(BROADCAST_HASHES + 1).count()
    if count <= BROADCAST_KEYS:
        return big.join(F.broadcast(keys), key, how)
    if count > BROADCAST_HASHES:
        return big.join(keys, key, how)
    hashes = F.broadcast(keys.select(F.xxhash64(key).alias("_hash")).distinct())
    alike = F.xxhash64(F.col(key)) == F.col("_hash")
    compared = big.join(hashes, alike, "left_semi").join(keys, key, how)
    return compared if how == "left_semi" else big.join(hashes, alike, "left_anti").unionByName(compared.select(*big.columns))
