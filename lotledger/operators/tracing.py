"""Following goods through the ledger: from lots to the documents that drew from them, and on to the lots these made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import reliable_checkpoint
from .skew import rows_with_keys

#: Levels after which what was reached so far is stored as one table again, so that plans stay small.
LEVELS_PER_TABLE = 8


def lot_uses(draws: DataFrame, batch_lines: DataFrame, sale_details: DataFrame) -> DataFrame:
    """item_stock_in_id, kind, id: each batch or sale that drew from a lot, once; a draw may serve both."""
    uses = []
    for lines, line_key, document_key, kind in (
            (batch_lines, "batch_order_details_id", "batch_order_id", "batch"), (sale_details, "sales_details_id", "sales_id", "sale")):
        served = draws.where(F.col(line_key).isNotNull() & F.col("item_stock_in_id").isNotNull()).select("item_stock_in_id", line_key).distinct()
        uses.append(served.join(lines.select(line_key, F.col(document_key).alias("id")), line_key).where("id IS NOT NULL").select(
            "item_stock_in_id", F.lit(kind).alias("kind"), "id"))
    return uses[0].unionByName(uses[1]).distinct()


def trace_goods(recalled: DataFrame, lots: DataFrame, draws: DataFrame, batch_lines: DataFrame, sale_details: DataFrame) -> DataFrame:
    """kind, id, steps: everything that goods from the ``recalled`` lots (item_stock_in_id) reached, by the fewest steps.

    A breadth-first search, one level of all paths at a time.  Each level reads the links of the
    lots or batches found last; what was found before is left out, so loops end.  A lot that very
    many documents drew from has its links spread over all tasks.
    """
    uses = reliable_checkpoint(lot_uses(draws, batch_lines, sale_details))
    made = reliable_checkpoint(lots.where("batch_order_id IS NOT NULL").select("batch_order_id", "item_stock_in_id").distinct())
    found = reliable_checkpoint(lots.select("item_stock_in_id").join(recalled.select("item_stock_in_id").distinct(), "item_stock_in_id", "left_semi")
                                .distinct().select(F.lit("lot").alias("kind"), F.col("item_stock_in_id").alias("id"), F.lit(0).alias("steps")))
    reached, steps = found, 0
    while not found.isEmpty():
        steps += 1
        if steps % 2:
            below = rows_with_keys(uses, found.select(F.col("id").alias("item_stock_in_id")), "item_stock_in_id").select("kind", "id")
        else:
            batches = found.where("kind = 'batch'").select(F.col("id").alias("batch_order_id"))
            below = rows_with_keys(made, batches, "batch_order_id").select(F.lit("lot").alias("kind"), F.col("item_stock_in_id").alias("id"))
        found = reliable_checkpoint(below.distinct().join(reached, ["kind", "id"], "left_anti").withColumn("steps", F.lit(steps)))
        reached = reached.unionByName(found)
        if steps % LEVELS_PER_TABLE == 0:
            reached = reliable_checkpoint(reached)
    return reached


def most_drawn_lot(lots: DataFrame, draws: DataFrame) -> DataFrame:
    """The lot that most draws name; of several, the one with the lowest running number."""
    per_lot = draws.groupBy("item_stock_in_id").agg(F.count(F.lit(1)).alias("draws"))
    return per_lot.join(lots.select("item_stock_in_id", "id_seq"), "item_stock_in_id").orderBy(F.desc("draws"), "id_seq").limit(1).select("item_stock_in_id")
