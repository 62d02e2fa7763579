"""Ordered work within groups of any size: running totals, the latest fact before a row, and serving needs from supplies.

Needs are served first in, first out.  Lay a group's needs end to end, and its supplies likewise: then a need takes from a supply what
their stretches have in common.  Between two neighbouring ends, of either kind, lies exactly one need and one supply,
so sorting the ends gives every match without comparing needs with supplies.

Running totals and "the next end of the other kind" are computed within range slices and carried
over between them, so one group may fill many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from .numbering import reliable_checkpoint


def in_slices(df: DataFrame, group: str, order_by: list[str]) -> DataFrame:
    """``df`` range-partitioned by group and order, with its partition as ``_slice``, stored so that all later steps agree."""
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reliable_checkpoint(df.repartitionByRange(slices, group, *order_by).withColumn("_slice", F.spark_partition_id()))


def running_totals(df: DataFrame, totals: dict[str, Column | str], group: str, order_by: list[str]) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its value (an exact number) up to and including each row of its group.

    The order must be total within a group, and groups not null.
    """
    rows = in_slices(df, group, order_by)
    within = Window.partitionBy("_slice", group).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each slice and group in it.
    before = rows.groupBy("_slice", group).agg(*[F.sum(v).cast(TOTAL).alias(f"_{name}") for name, v in totals.items()]).select(
        "_slice", group, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).cast(TOTAL).alias(f"_{name}") for name in totals])
    local = rows.withColumns({name: F.sum(v).over(within).cast(TOTAL) for name, v in totals.items()})
    return local.join(before, ["_slice", group]).withColumns({name: (F.col(f"_{name}") + F.col(name)).cast(TOTAL) for name in totals}).drop(
        "_slice", *[f"_{name}" for name in totals])


def latest_before(rows: DataFrame, time: str, facts: DataFrame, fact_order: list[str], group: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the last of the group's ``facts``, as a struct, that is not later than the row's ``time``.

    ``fact_order`` begins with the facts' time; its other columns break ties, the greatest coming last.  Rows
    without such a fact, and those of no group, get null.
    """
    fact, row = F.struct(*facts.columns), F.struct(*rows.columns)
    both = facts.where(F.col(group).isNotNull()).select(
        group, F.struct(F.col(fact_order[0]).alias("time"), F.lit(0).alias("kind"), F.struct(*fact_order[1:]).alias("tie")).alias("place"), fact.alias("_fact")
    ).unionByName(rows.where(F.col(group).isNotNull()).select(
        group, F.struct(F.col(time).alias("time"), F.lit(1).alias("kind"), F.lit(None).alias("tie")).alias("place"), row.alias("_row")),
        allowMissingColumns=True)
    sliced = in_slices(both, group, ["place"])
    so_far = Window.partitionBy("_slice", group).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = sliced.groupBy("_slice", group).agg(F.max_by("_fact", F.when(F.col("_fact").isNotNull(), F.col("place"))).alias("_last"))
    carried = last.select("_slice", group, F.last("_last", True).over(earlier).alias("_carried"))
    found = sliced.withColumn("_fact", F.last("_fact", True).over(so_far)).where("_row IS NOT NULL").join(carried, ["_slice", group]).select(
        "_row.*", F.coalesce("_fact", "_carried").alias(name))
    return found.unionByName(rows.where(F.col(group).isNull()), allowMissingColumns=True)


def match_in_order(needs: DataFrame, supplies: DataFrame, group: str) -> DataFrame:
    """group, need, supply, amount: what each need takes of each supply of its group, both in order.

    Both tables have ``group``, ``key`` (of any type), ``amount`` (an exact decimal above 0) and
    ``place`` (a total order within the group).  What no supply covers is one more row with a null supply.
    """
    ends = []
    for rows, own, other in ((needs, "need", "supply"), (supplies, "supply", "need")):
        total = running_totals(rows.where(F.col(group).isNotNull()).select(group, "key", "amount", "place"), {"end": "amount"}, group, ["place"])
        ends.append((total.select(group, "end", F.col("key").alias(own)), other))
    (need_ends, _), (supply_ends, _) = ends
    kinds = {"need": needs.schema["key"].dataType, "supply": supplies.schema["key"].dataType}
    both = need_ends.withColumn("supply", F.lit(None).cast(kinds["supply"])).unionByName(
        supply_ends.withColumn("need", F.lit(None).cast(kinds["need"])))
    # At most one need and one supply end at the same place.
    rows = in_slices(both.groupBy(group, "end").agg(F.max("need").alias("need"), F.max("supply").alias("supply")), group, ["end"])

    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("end", c)))[c]
    summary = rows.groupBy("_slice", group).agg(first("need").alias("need"), first("supply").alias("supply"), F.max("end").alias("end"))
    later = Window.partitionBy(group).orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("_slice", group, F.last("need", True).over(later).alias("_need"), F.last("supply", True).over(later).alias("_supply"),
                             F.coalesce(F.max("end").over(earlier), F.lit(0)).alias("_start"))
    backwards = Window.partitionBy("_slice", group).orderBy(F.desc("end"))
    up_to = backwards.rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("_slice", group, "end", F.last("need", True).over(up_to).alias("need"), F.last("supply", True).over(up_to).alias("supply"),
                        F.lead("end").over(backwards).alias("start"))
    matched = local.join(carried, ["_slice", group]).select(
        group, F.coalesce("need", "_need").alias("need"), F.coalesce("supply", "_supply").alias("supply"),
        (F.col("end") - F.coalesce("start", "_start")).cast(TOTAL).alias("amount")).where("need IS NOT NULL")
    ungrouped = needs.where(F.col(group).isNull()).select(
        group, F.col("key").alias("need"), F.lit(None).cast(kinds["supply"]).alias("supply"), F.col("amount").cast(TOTAL).alias("amount"))
    return matched.unionByName(ungrouped)
