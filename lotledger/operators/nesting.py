"""Nesting related rows into documents: a to-one parent as a struct, to-many children as a list.

Children are only ever collected per document (an order's lines, a line's draws), whose
size is bounded by what one document holds; nothing is collected per item or per lot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_parent(df: DataFrame, parent: DataFrame, key: str, fields: list[str], alias: str,
                  parent_key: str | None = None) -> DataFrame:
    """Add the parent row matched on ``key`` as a struct ``alias`` of ``fields`` (null when none)."""
    parent_key = parent_key or key
    p = parent.select(F.col(parent_key).alias("_pk"), F.struct(*[F.col(f) for f in fields]).alias(alias))
    return df.join(p, df[key] == p["_pk"], "left").drop("_pk")


def nest_children(df: DataFrame, children: DataFrame, key: str, fields: list[Column | str], alias: str,
                  order_by: str = "id_seq") -> DataFrame:
    """Add the children of each row (matched on ``key``) as a list sorted by ``order_by``; [] when none."""
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    packed = children.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("_order"), F.struct(*cols).alias("_c")))).alias("_l")
    ).select(key, F.transform("_l", lambda e: e["_c"]).alias(alias))
    out = df.join(packed, key, "left")
    element = children.select(F.struct(*cols).alias("_c")).schema["_c"].dataType
    empty = F.array().cast(f"array<{element.simpleString()}>")
    return out.withColumn(alias, F.coalesce(F.col(alias), empty))
