"""Reports on single movements of stock: the card of every item, and sales priced below cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import as_double, dec, minus, times
from ..operators.matching import latest_before, running_totals
from ..operators.skew import split_join
from ..sources.tables import Ledger


def stock_card(spark: SparkSession, location: str) -> DataFrame:
    """Every receipt and draw of each item in order of time, with the quantity and value left after it.

    Draws belong to their lot's item and are valued at its cost.  At equal times receipts come
    first, then lower running numbers.  Balances may be negative, since nothing stops an overdraw.
    """
    t = Ledger(spark, location)
    lots = t["stock_lots"].where("inventory_id IS NOT NULL")
    received = lots.select(F.lit("in").alias("kind"), F.col("item_stock_in_id").alias("movement_id"), "inventory_id", "created_at", "id_seq",
                           dec("quantity").alias("moved"), times("quantity", "cost").alias("worth"))
    draws = t["stock_draws"].select("item_stock_in_id", "item_stock_out_id", "created_at", "id_seq", F.col("quantity").alias("drawn"))
    drawn = split_join(draws, lots.select("item_stock_in_id", "inventory_id", "cost"), "item_stock_in_id").select(
        F.lit("out").alias("kind"), F.col("item_stock_out_id").alias("movement_id"), "inventory_id", "created_at", "id_seq",
        (-dec("drawn")).alias("moved"), (-times("drawn", "cost")).alias("worth"))
    card = running_totals(received.unionByName(drawn), {"position": F.lit(1), "balance_quantity": "moved", "balance_value": "worth"},
                          "inventory_id", ["created_at", "kind", "id_seq", "movement_id"])
    return card.select("kind", "movement_id", "inventory_id", F.col("position").cast("long").alias("position"), "created_at",
                       *[as_double(F.col(c)).alias(name) for c, name in (("moved", "quantity"), ("worth", "value"))],
                       *[as_double(F.col(c)).alias(c) for c in ("balance_quantity", "balance_value")])


def sales_below_cost(spark: SparkSession, location: str) -> DataFrame:
    """Sale lines priced below the unit cost of the lot of their item received last by the date of sale, with the loss."""
    t = Ledger(spark, location)
    sales = t["sale_orders"].select("sales_id", "sales_date", "status")
    lines = t["sale_details"].select("sales_details_id", "sales_id", "inventory_id", "quantity", "amount").join(sales, "sales_id")
    lots = t["stock_lots"].select("inventory_id", "created_at", "id_seq", "item_stock_in_id", F.col("cost").alias("unit_cost"))
    priced = latest_before(lines, "sales_date", lots, ["created_at", "id_seq", "item_stock_in_id"], "inventory_id", "lot")
    return priced.where(F.col("amount") < F.col("lot.unit_cost")).select(
        "sales_details_id", "sales_id", "inventory_id", "sales_date", "status", "quantity", "amount", "lot.item_stock_in_id", "lot.unit_cost",
        as_double(F.col("quantity").cast("decimal(18,6)") * minus(dec("lot.unit_cost"), dec("amount")).cast("decimal(19,6)")).alias("loss"))
