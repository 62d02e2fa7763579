"""Mixing sources to target weights along a curriculum that changes over training time.

Each source has a weight schedule: (time, weight) points from time 0 to 1, straight lines
between them.  The area under a schedule is the source's overall weight.  It fixes the
source's share of the mix, and its running area says how much of that share training has
asked for by any time.  Inverting this demand gives every taken document its position.

Within a source, documents stand in an order given by hashes of doc_id and text.  The mix
takes the source's words from the start of that order, a second time where the target
exceeds the source, so taken words differ from the target by at most half of one document.

Only DataFrame expressions are used.  Running sums go over slices of a few thousand
documents, then over the slices' totals, so that a source with a third of all rows is
summed by many tasks.

Results by case: null text has size 0 and a null source is a source of its own, the last;
documents of size 0 add no words and count as taken where the mix reaches their place; rows equal
in doc_id, source and text share their place's result in any order; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import row_keys, sized, stored

#: (time, weight) points by turn for the sources in code-point order; the areas are 5, 2 and 1.
#: The heaviest sources lead at the start, the lightest come in towards the end.
SCHEDULES = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))
WORD = r"[^\\x20\\x09-\\x0D]+"
#: Documents whose sizes one task sums in order.
SLICE_ROWS = 5000


def schedule_area(schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def _schedule_column(schedule) -> Column:
    """The segments of a schedule with the share of its area before each."""
    whole, before, segments = schedule_area(schedule), 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        segments.append(F.struct(F.lit(float(t0)).alias("t"), F.lit(w0 / whole).alias("w"),
                                 F.lit((w1 - w0) / (t1 - t0) / whole).alias("slope"), F.lit(before).alias("before")))
        before += (t1 - t0) * (w0 + w1) / 2 / whole
    return F.array(*segments)


def source_targets(sizes: DataFrame, share: float, most: float, schedules=SCHEDULES) -> DataFrame:
    """One row per source: source_size, target words, schedule segments and number of documents.

    The targets add up to ``share`` of all words.  None exceeds ``most`` times its source;
    what is cut off there goes to the others by weight.  With sources in the order of the
    ratio at which they are full, that level is the largest one any of them implies.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(schedules)
    pick = lambda values: F.element_at(F.array(*values), (turn + 1).cast("int"))
    weighed = totals.select("*", pick([F.lit(schedule_area(s)) for s in schedules]).alias("weight"),
                            pick([_schedule_column(s) for s in schedules]).alias("schedule"))
    full = most * F.col("source_size")
    by_ratio = Window.orderBy(full / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    room = F.sum("source_size").over(everything) * share - (F.sum(full).over(by_ratio) - full)
    others = F.sum("weight").over(everything) - (F.sum("weight").over(by_ratio) - F.col("weight"))
    leveled = weighed.select("*", (room / others).alias("level"))
    target = F.least(most * F.col("source_size"), F.max("level").over(everything) * F.col("weight"))
    return leveled.select("source", "source_size", "source_docs", target.cast("double").alias("target"), "schedule")


def training_time(share: Column, schedule: str) -> Column:
    """When a source's schedule has asked for ``share`` (0 to 1) of its words: the inverse of its running area."""
    segment = F.element_at(F.filter(F.col(schedule), lambda s: s["before"] <= share), -1)
    area = share - segment["before"]
    root = F.sqrt(F.greatest(segment["w"] * segment["w"] + 2 * segment["slope"] * area, F.lit(0.0)))
    return F.least(F.lit(1.0), segment["t"] + F.when(area > 0, 2 * area / (segment["w"] + root)).otherwise(0.0))


def mixture(docs: DataFrame, share: float = 1.5, most: int = 2, schedules=SCHEDULES) -> DataFrame:
    """How often and when the mix takes each document, in training order (documents not taken last).

    Returns _k1 and _k2 (see :func:`~lotledger.llm.frames.row_keys`), doc_id, source, size,
    source_size, target, copies, taken and positions (training times from 0 to 1, one per copy).
    """
    sizes = stored(docs.select("doc_id", "source", *row_keys("doc_id", "source", "text"),
                               F.coalesce(F.expr(f"regexp_count(text, '{WORD}')"), F.lit(0)).cast("long").alias("size")))
    targets = sized(stored(source_targets(sizes, share, most, schedules)))
    # The first hash spreads a source's documents evenly over its slices, in order.
    place = F.col("_k1") / F.lit(2.0**64) + 0.5
    dealt = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "source_size", "target", "schedule",
        F.floor(place * F.ceil(F.col("source_docs") / SLICE_ROWS)).alias("slice"))
    in_slice = Window.partitionBy("source", "slice").orderBy("_k1", "_k2").rowsBetween(Window.unboundedPreceding, -1)
    ahead = dealt.select("*", F.coalesce(F.sum("size").over(in_slice), F.lit(0)).alias("ahead"))
    per_slice = dealt.groupBy("source", "slice").agg(F.sum("size").alias("n"))
    offsets = sized(stored(per_slice.select("source", "slice", (
        F.sum("n").over(Window.partitionBy("source").orderBy("slice")) - F.col("n")).alias("offset"))))
    placed = ahead.alias("a").join(offsets.alias("o"), F.col("a.source").eqNullSafe(F.col("o.source"))
                                   & (F.col("a.slice") == F.col("o.slice"))).select("a.*", "offset")
    middle = F.col("offset") + F.col("ahead") + F.col("size") / 2
    places = F.filter(F.array(*[middle + i * F.col("source_size") for i in range(most)]), lambda x: x < F.col("target"))
    taken = placed.select("*", places.alias("places")).select(
        "_k1", "_k2", "doc_id", "source", "size", "source_size", "target", F.size("places").alias("copies"),
        (F.size("places") * F.col("size")).cast("long").alias("taken"),
        F.transform("places", lambda x: training_time(x / F.col("target"), "schedule")).alias("positions"))
    return taken.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "_k1", "_k2")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix in training order: the columns of ``docs``, each row as often as it is taken."""
    plan = stored(mixture(docs, **settings)).where("copies > 0").dropDuplicates(["_k1", "_k2"])
    taken = docs.select("*", *row_keys("doc_id", "source", "text")).join(
        plan.select("_k1", "_k2", F.explode("positions").alias("_position")), ["_k1", "_k2"])
    return taken.orderBy("_position", "_k1", "_k2").select([F.col(f"`{c}`") for c in docs.columns])
