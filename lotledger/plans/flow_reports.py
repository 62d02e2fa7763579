"""Where goods went, what they are needed for, and how fast they move.

Each public function takes a SparkSession and the folder holding the ledger tables, plus
optional parameters, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.dates import month_start
from ..functions.money import TOTAL, as_double, dec, exact_sum, minus, total_times, zero
from ..operators.matching import match_in_order
from ..operators.skew import join_known_keys, split_join
from ..operators.stock import drawn_per_lot
from ..operators.tracing import most_drawn_lot, trace_goods
from ..sources.tables import Ledger

#: Statuses of documents whose lines still wait for goods.
OPEN_BATCHES = ["pending", "in_progress"]
OPEN_SALES = ["pending", "shipped"]


def trace_recalled_lots(spark: SparkSession, location: str, lots: list[str] | None = None) -> DataFrame:
    """Every batch, product lot and sale that goods from the recalled lots reached, with the fewest steps to it.

    Without ``lots``, the lot that most draws name is recalled.
    """
    t = Ledger(spark, location)
    recalled = most_drawn_lot(t["stock_lots"], t["stock_draws"]) if lots is None else spark.createDataFrame(
        [(lot,) for lot in lots], "item_stock_in_id string")
    return trace_goods(recalled, t["stock_lots"], t["stock_draws"], t["batch_lines"], t["sale_details"])


def short_lines(t: Ledger) -> DataFrame:
    """Lines of open batches and sales that have drawn less than their quantity: line_kind, line_id, inventory_id, created_at, needed."""
    short = []
    for kind, lines, line_key, documents, document_key, open_statuses in (
            ("batch", "batch_lines", "batch_order_details_id", "batch_orders", "batch_order_id", OPEN_BATCHES),
            ("sale", "sale_details", "sales_details_id", "sale_orders", "sales_id", OPEN_SALES)):
        waiting = t[documents].where(F.col("status").isin(open_statuses)).select(document_key)
        drawn = t["stock_draws"].where(F.col(line_key).isNotNull()).groupBy(line_key).agg(exact_sum(dec("quantity")).alias("drawn"))
        rows = t[lines].join(waiting, document_key, "left_semi").join(drawn, line_key, "left")
        short.append(rows.select(F.lit(kind).alias("line_kind"), F.col(line_key).alias("line_id"), "inventory_id", "created_at",
                                 minus(dec("quantity"), F.coalesce("drawn", zero())).alias("needed")))
    return short[0].unionByName(short[1]).where("needed > 0")


def propose_draws(spark: SparkSession, location: str) -> DataFrame:
    """Which lots, oldest first, the open lines should draw from, and what stock can't cover.

    Lines are served in the order of their creation; each empties one lot before it takes from the next.
    """
    t = Ledger(spark, location)
    needs = short_lines(t).select("inventory_id", F.struct("line_kind", "line_id").alias("key"), F.col("needed").alias("amount"),
                                  F.struct("created_at", "line_id", "line_kind").alias("place"))
    left = t["stock_lots"].join(drawn_per_lot(t["stock_draws"]), "item_stock_in_id", "left").select(
        "inventory_id", F.col("item_stock_in_id").alias("key"), minus(dec("quantity"), F.coalesce("drawn", zero())).alias("amount"),
        F.struct("id_seq", "item_stock_in_id").alias("place")).where("amount > 0")
    matched = match_in_order(needs, left, "inventory_id")
    return matched.select("need.line_kind", "need.line_id", "inventory_id", F.col("supply").alias("item_stock_in_id"),
                          as_double(F.col("amount")).alias("quantity"))


def item_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Per item and month: opening and closing stock, the quantity drawn, and how often that turned the average stock over.

    Months run without gaps from an item's first movement to the ledger's last one.
    """
    t = Ledger(spark, location)
    lots = t["stock_lots"].where("inventory_id IS NOT NULL")
    received = lots.groupBy("inventory_id", month_start("created_at").alias("month")).agg(
        exact_sum(dec("quantity")).alias("in_quantity"), zero().alias("out_quantity"))
    # A lot that carries many draws is a row for each month before it meets its item.
    per_lot = t["stock_draws"].groupBy("item_stock_in_id", month_start("created_at").alias("month")).agg(exact_sum(dec("quantity")).alias("drawn"))
    drawn = per_lot.join(lots.select("item_stock_in_id", "inventory_id"), "item_stock_in_id").groupBy("inventory_id", "month").agg(
        zero().alias("in_quantity"), exact_sum(F.col("drawn")).alias("out_quantity"))
    moved = received.unionByName(drawn).where("month IS NOT NULL").groupBy("inventory_id", "month").agg(
        exact_sum(F.col("in_quantity")).alias("in_quantity"), exact_sum(F.col("out_quantity")).alias("out_quantity"))
    last = moved.agg(F.max("month")).scalar()
    months = moved.groupBy("inventory_id").agg(F.min("month").alias("first")).select(
        "inventory_id", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    up_to = Window.partitionBy("inventory_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = minus(F.coalesce("in_quantity", zero()), F.coalesce("out_quantity", zero()))
    grid = months.join(moved, ["inventory_id", "month"], "left").select(
        "inventory_id", "month", change.alias("change"), F.coalesce("out_quantity", zero()).alias("drawn"))
    grid = grid.withColumn("closing", F.sum("change").over(up_to).cast(TOTAL)).withColumn("opening", minus(F.col("closing"), F.col("change")))
    average = (as_double(F.col("opening") + F.col("closing")) / 2).alias("average_quantity")
    return grid.select(
        "inventory_id", "month", as_double(F.col("opening")).alias("opening_quantity"), as_double(F.col("closing")).alias("closing_quantity"),
        as_double(F.col("drawn")).alias("drawn_quantity"), average).withColumn(
        "turnover", F.when(F.col("average_quantity") > 0, F.col("drawn_quantity") / F.col("average_quantity")))


def _per_document(t: Ledger, line_key: str, lines: str, document_key: str, kind: str) -> DataFrame:
    """document_kind, document_id, item_stock_in_id, draws, quantity of the draws that name a line of ``lines``."""
    per_line = t["stock_draws"].where(F.col(line_key).isNotNull()).groupBy("item_stock_in_id", line_key).agg(
        F.count(F.lit(1)).alias("draws"), exact_sum(dec("quantity")).alias("drawn"))
    return per_line.join(t[lines].select(line_key, document_key), line_key).where(F.col(document_key).isNotNull()).groupBy(
        F.lit(kind).alias("document_kind"), F.col(document_key).alias("document_id"), "item_stock_in_id").agg(
        F.sum("draws").alias("draws"), exact_sum(F.col("drawn")).alias("drawn"))


def lot_consumption_by_document(spark: SparkSession, location: str) -> DataFrame:
    """Each lot that a batch or sale drew from, with quantity, cost and the order or batch that the lot came from."""
    t = Ledger(spark, location)
    used = _per_document(t, "batch_order_details_id", "batch_lines", "batch_order_id", "batch").unionByName(
        _per_document(t, "sales_details_id", "sale_details", "sales_id", "sale"))
    sources = join_known_keys(
        t["stock_lots"].select("item_stock_in_id", "inventory_id", "cost", "purchase_order_details_id", "batch_order_id"),
        t["purchase_lines"].select("purchase_order_details_id", "purchase_order_id"), "purchase_order_details_id", "item_stock_in_id")
    by_purchase, by_batch = F.col("purchase_order_details_id").isNotNull(), F.col("batch_order_id").isNotNull()
    lots = sources.select(
        "item_stock_in_id", "inventory_id", "cost", F.when(by_purchase, "purchase").when(by_batch, "batch").otherwise("none").alias("source_kind"),
        F.when(by_purchase, F.col("purchase_order_id")).when(by_batch, F.col("batch_order_id")).alias("source_id"))
    return split_join(used, lots, "item_stock_in_id").select(
        "document_kind", "document_id", "item_stock_in_id", "inventory_id", "source_kind", "source_id", "draws",
        as_double(F.col("drawn")).alias("quantity"), F.col("cost").alias("unit_cost"), as_double(total_times(F.col("drawn"), "cost")).alias("total_cost"))


def lots_drawn_for_other_items(t: Ledger) -> DataFrame:
    """item_stock_in_id of lots with a draw that serves a line of another item: its batch line's or else its sale line's."""
    batch = t["batch_lines"].select("batch_order_details_id", F.col("inventory_id").alias("_batch_item"), F.lit(True).alias("_batch"))
    sale = t["sale_details"].select("sales_details_id", F.col("inventory_id").alias("_sale_item"))
    draws = t["stock_draws"].select("item_stock_out_id", "item_stock_in_id", "batch_order_details_id", "sales_details_id")
    served = join_known_keys(join_known_keys(draws, batch, "batch_order_details_id", "item_stock_out_id"), sale, "sales_details_id", "item_stock_out_id")
    item = F.when(F.col("_batch"), F.col("_batch_item")).otherwise(F.col("_sale_item"))
    # A lot meets its own item as one row for each item that was served from it.
    pairs = served.select("item_stock_in_id", item.alias("served")).where("served IS NOT NULL").distinct()
    return pairs.join(t["stock_lots"].select("item_stock_in_id", "inventory_id"), "item_stock_in_id").where(
        "served != inventory_id").select("item_stock_in_id").distinct()


def supplier_lot_quality(spark: SparkSession, location: str) -> DataFrame:
    """Per supplier: how many of its lots were overdrawn or drawn for another item's line, and their share."""
    t = Ledger(spark, location)
    orders = t["purchase_lines"].select("purchase_order_details_id", "purchase_order_id").join(
        t["purchase_orders"].select("purchase_order_id", "supplier_id"), "purchase_order_id")
    lots = t["stock_lots"].where("purchase_order_details_id IS NOT NULL").select("item_stock_in_id", "quantity", "purchase_order_details_id").join(
        orders, "purchase_order_details_id")
    judged = lots.join(drawn_per_lot(t["stock_draws"]), "item_stock_in_id", "left").join(
        lots_drawn_for_other_items(t).withColumn("mismatched", F.lit(True)), "item_stock_in_id", "left")
    overdrawn, mismatched = F.coalesce(F.col("drawn") > dec("quantity"), F.lit(False)), F.coalesce("mismatched", F.lit(False))
    per_supplier = judged.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lots"), F.count_if(overdrawn).alias("overdrawn_lots"), F.count_if(mismatched).alias("mismatched_lots"),
        F.count_if(overdrawn | mismatched).alias("flagged_lots"))

    def counted(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast("long")).alias(name)

    return t["suppliers"].select("supplier_id", "supplier_name").join(per_supplier, "supplier_id", "left").select(
        "supplier_id", "supplier_name", counted("lots"), counted("overdrawn_lots"), counted("mismatched_lots"), counted("flagged_lots"),
        (F.col("flagged_lots") / F.col("lots")).alias("flagged_share"))
