"""Stock valuation and ledger reports over whole tables.

Each public function takes a SparkSession and the folder holding the ledger tables, plus
optional parameters, and returns a lazy DataFrame.  The frame-level work lives in
:mod:`lotledger.operators.stock`; these functions choose inputs, filters and output columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import created_between, month_start, ts_literal
from ..functions.money import as_double, dec, exact_sum, minus, times, total_times, zero
from ..functions.text import contains_text
from ..operators import stock as st
from ..operators.filters import page_rows, with_count
from ..operators.skew import join_known_keys, rows_with_keys, split_join
from ..schema import KEYS, REFERENCES
from ..sources.tables import Ledger

ITEM_COLUMNS = [
    "inventory_id", "id_seq", "item_name", "item_description", "item_type", "item_measurement",
    "item_measurement_type", "created_at", "updated_at",
]
SUMMARY_COLUMNS = ["custom_id", "total_stock_in", "total_stock_out", "remaining_stocks"]

# Instants used when a report is run without its time parameter: the day after the
# ledger's business rows end, and the start of its last business year.
DEFAULT_AGING_DATE = dt.datetime(2025, 11, 1)
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def matching_items(items: DataFrame, search: str | None = None, start=None, end=None) -> DataFrame:
    """Catalogue items whose name or type contains ``search`` and whose creation day is in range."""
    for cond in (contains_text(["item_name", "item_type"], search), created_between("created_at", start, end)):
        if cond is not None:
            items = items.where(cond)
    return items


def valuation(items: DataFrame, lots: DataFrame, draws: DataFrame, restrict: bool = False) -> DataFrame:
    """Items with in, out and remaining summaries.  ``restrict`` first limits lots and draws to the given items."""
    if restrict:
        lots = rows_with_keys(lots, items, "inventory_id")
        draws = rows_with_keys(draws, lots, "item_stock_in_id")
    exact = st.item_stock_exact(items, lots, draws)
    return st.stock_summaries(exact).select(*ITEM_COLUMNS, *SUMMARY_COLUMNS)


def stock_on_hand(spark: SparkSession, location: str, search: str | None = None, start=None, end=None) -> DataFrame:
    """Per catalogue item: received, drawn and remaining quantity and value at lot cost."""
    t = Ledger(spark, location)
    items = matching_items(t["catalog_items"].select(*ITEM_COLUMNS), search, start, end)
    filtered = bool(search) or start is not None or end is not None
    return valuation(items, t["stock_lots"], t["stock_draws"], restrict=filtered)


def stock_on_hand_page(spark: SparkSession, location: str, page: int = 1, take: int = 5,
                       search: str | None = None, start=None, end=None) -> DataFrame:
    """One page of the valuation, newest items first, with the count of all matching items.

    Items are ranked and paged before any stock figure is computed, so only the page's
    items (at most ``take``) have their lots and draws summed.
    """
    t = Ledger(spark, location)
    items = matching_items(t["catalog_items"].select(*ITEM_COLUMNS), search, start, end)
    page_items = page_rows(items, "id_seq", page, take)
    rows = valuation(page_items, t["stock_lots"], t["stock_draws"], restrict=True)
    out = with_count(rows, items).orderBy(F.col("id_seq").desc())
    return out.select("inventory_id", "id_seq", *SUMMARY_COLUMNS, "count")


def lot_balances(spark: SparkSession, location: str) -> DataFrame:
    t = Ledger(spark, location)
    return st.lot_balances(t["stock_lots"], t["stock_draws"])


def open_lots(spark: SparkSession, location: str, items=None) -> DataFrame:
    t = Ledger(spark, location)
    return st.open_lots(t["stock_lots"], t["stock_draws"], items)


def lot_totals(spark: SparkSession, location: str) -> DataFrame:
    t = Ledger(spark, location)
    return st.lot_totals(t["stock_lots"], t["stock_draws"])


def _first_with_lines(lines: DataFrame, headers: DataFrame, key: str) -> str | None:
    """The document with the lowest running number among those that have lines (one scalar)."""
    row = headers.join(lines.select(key).distinct(), key, "left_semi").orderBy("id_seq").select(key).first()
    return row[0] if row else None


def _has_lines(lines: DataFrame, key: str, value: str | None) -> bool:
    if value is None:
        return False
    return lines.where(F.col(key) == F.lit(value)).limit(1).count() > 0


def _open_lots_excluding(lots, draws, lines, line_key, has_lines, null_aware):
    counted = st.exclude_document_draws(draws, lines, line_key, has_lines, null_aware)
    return st.lot_balances(lots, counted)


def open_lots_for_batch(spark: SparkSession, location: str, batch_order_id: str | None = None,
                        null_aware: bool = True) -> DataFrame:
    """Open lots while one batch is edited: its own draws are ignored, labelled with the PO code.

    As SQL ``NOT IN`` does, when the batch has lines the draws with no batch line (sale
    draws) are ignored as well; ``null_aware=False`` keeps them.  Without a batch id the
    earliest batch that has lines is used.
    """
    t = Ledger(spark, location)
    lines_all = t["batch_lines"]
    if batch_order_id is None:
        batch_order_id = _first_with_lines(lines_all, t["batch_orders"], "batch_order_id")
    lines = lines_all.where(F.col("batch_order_id") == F.lit(batch_order_id)).select("batch_order_details_id")
    has = _has_lines(lines_all, "batch_order_id", batch_order_id)
    bal = _open_lots_excluding(t["stock_lots"], t["stock_draws"], lines, "batch_order_details_id", has, null_aware)
    codes = st.purchase_codes(t["stock_lots"], t["purchase_lines"], t["purchase_orders"])
    return bal.join(codes, "item_stock_in_id", "left").select(
        "inventory_id", "item_stock_in_id", "id_seq", "cost", "remaining_quantity", "total_cost",
        F.col("purchase_code").alias("purchase_order_id"),
    )


def open_lots_for_sale(spark: SparkSession, location: str, sales_id: str | None = None,
                       null_aware: bool = True) -> DataFrame:
    """Open lots while one sale is edited: its own draws are ignored, labelled with the BO code."""
    t = Ledger(spark, location)
    lines_all = t["sale_details"]
    if sales_id is None:
        sales_id = _first_with_lines(lines_all, t["sale_orders"], "sales_id")
    lines = lines_all.where(F.col("sales_id") == F.lit(sales_id)).select("sales_details_id")
    has = _has_lines(lines_all, "sales_id", sales_id)
    bal = _open_lots_excluding(t["stock_lots"], t["stock_draws"], lines, "sales_details_id", has, null_aware)
    codes = st.batch_codes(t["stock_lots"], t["batch_orders"])
    return bal.join(codes, "item_stock_in_id", "left").select(
        "inventory_id", "item_stock_in_id", "id_seq", "cost", "remaining_quantity", "total_cost",
        F.col("batch_code").alias("batch_order_id"),
    )


def stock_in_totals(spark: SparkSession, location: str) -> DataFrame:
    return st.stock_in_totals(Ledger(spark, location)["stock_lots"])


def stock_out_totals(spark: SparkSession, location: str) -> DataFrame:
    t = Ledger(spark, location)
    return st.stock_out_totals(t["stock_draws"], t["stock_lots"])


def cost_draws(spark: SparkSession, location: str) -> DataFrame:
    t = Ledger(spark, location)
    return st.cost_draws(t["stock_draws"], t["stock_lots"])


def lot_origins(spark: SparkSession, location: str) -> DataFrame:
    t = Ledger(spark, location)
    return st.lot_origins(t["stock_lots"], t["purchase_lines"], t["purchase_orders"], t["batch_orders"])


def stock_as_of(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stock per item as it stood at ``as_of``: lots and draws created by then.

    A draw made by then counts even if its lot was recorded later, at that lot's cost and
    on that lot's item.
    """
    t = Ledger(spark, location)
    cutoff = ts_literal(as_of)
    items = t["catalog_items"].where(F.col("created_at") <= cutoff).select("inventory_id")
    lots_then = t["stock_lots"].where(F.col("created_at") <= cutoff)
    draws_then = t["stock_draws"].where(F.col("created_at") <= cutoff)
    ins = st.stock_in_totals_exact(lots_then)
    outs = st.stock_out_totals_exact(draws_then, t["stock_lots"])
    out = items.join(ins, "inventory_id", "left").join(outs, "inventory_id", "left")
    for c in ("in_quantity", "in_cost", "out_quantity", "out_cost"):
        out = out.withColumn(c, F.coalesce(F.col(c), zero()))
    return out.select(
        "inventory_id",
        as_double(F.col("in_quantity")).alias("in_quantity"), as_double(F.col("in_cost")).alias("in_cost"),
        as_double(F.col("out_quantity")).alias("out_quantity"), as_double(F.col("out_cost")).alias("out_cost"),
        as_double(minus(F.col("in_quantity"), F.col("out_quantity"))).alias("remaining_quantity"),
        as_double(minus(F.col("in_cost"), F.col("out_cost"))).alias("remaining_cost"),
    )


def stock_movement_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Per item and month: received and drawn quantity and value, and the net quantity."""
    t = Ledger(spark, location)
    lots, draws = t["stock_lots"], t["stock_draws"]
    ins = lots.groupBy("inventory_id", month_start("created_at").alias("month")).agg(
        exact_sum(dec("quantity")).alias("iq"), exact_sum(times("quantity", "cost")).alias("ic")
    )
    per_lot_month = draws.groupBy("item_stock_in_id", month_start("created_at").alias("month")).agg(
        exact_sum(dec("quantity")).alias("drawn")
    )
    outs = (
        per_lot_month.join(lots.select("item_stock_in_id", "inventory_id", "cost"), "item_stock_in_id")
        .groupBy("inventory_id", "month")
        .agg(exact_sum(F.col("drawn")).alias("oq"),
             exact_sum(total_times(F.col("drawn"), "cost")).alias("oc"))
    )
    both = ins.join(outs, ["inventory_id", "month"], "full_outer")
    q = {c: F.coalesce(F.col(c), zero()) for c in ("iq", "ic", "oq", "oc")}
    return both.select(
        "inventory_id", "month",
        as_double(q["iq"]).alias("in_quantity"), as_double(q["ic"]).alias("in_cost"),
        as_double(q["oq"]).alias("out_quantity"), as_double(q["oc"]).alias("out_cost"),
        as_double(minus(q["iq"], q["oq"])).alias("net_quantity"),
    )


def overdrawn_lots(spark: SparkSession, location: str) -> DataFrame:
    """Lots whose draws exceed what was received, with the excess."""
    t = Ledger(spark, location)
    per_lot = st.drawn_per_lot(t["stock_draws"])
    j = t["stock_lots"].join(per_lot, "item_stock_in_id").where(F.col("drawn") > dec("quantity"))
    excess = minus(F.col("drawn"), dec("quantity"))
    return j.select(
        "item_stock_in_id", "inventory_id", "quantity",
        as_double(F.col("drawn")).alias("drawn_quantity"),
        as_double(excess).alias("excess_quantity"),
        as_double(total_times(excess, "cost")).alias("excess_cost"),
        "draw_count",
    )


def draw_item_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Draws taking stock from a lot of another item than the line they serve."""
    t = Ledger(spark, location)
    draws = t["stock_draws"].select("item_stock_out_id", "item_stock_in_id", "batch_order_details_id",
                                    "sales_details_id")
    lots = t["stock_lots"].select("item_stock_in_id", F.col("inventory_id").alias("lot_item"))
    bl = t["batch_lines"].select("batch_order_details_id", F.col("inventory_id").alias("_batch_item"))
    sl = t["sale_details"].select("sales_details_id", F.col("inventory_id").alias("_sale_item"))
    # A draw serves a batch line or a sale line, so each of the two keys is missing from many draws.
    j = split_join(draws, lots, "item_stock_in_id")
    j = join_known_keys(j, bl, "batch_order_details_id", "item_stock_out_id")
    j = join_known_keys(j, sl, "sales_details_id", "item_stock_out_id")
    line_item = F.coalesce(F.col("_batch_item"), F.col("_sale_item"))
    kind = F.when(F.col("_batch_item").isNotNull(), "batch").when(F.col("_sale_item").isNotNull(), "sale")
    return j.where(line_item.isNotNull() & (F.col("lot_item") != line_item)).select(
        "item_stock_out_id", "item_stock_in_id", "lot_item", line_item.alias("line_item"), kind.alias("line_kind")
    )


AGE_BUCKETS = [(0, 30, "0-30"), (31, 90, "31-90"), (91, 180, "91-180"), (181, 365, "181-365")]


def lot_aging(spark: SparkSession, location: str, at=DEFAULT_AGING_DATE) -> DataFrame:
    """Value held in open lots per item, bucketed by lot age in whole days at ``at``."""
    t = Ledger(spark, location)
    cutoff = ts_literal(at)
    lots = t["stock_lots"].where(F.col("created_at") <= cutoff)
    b = st.lot_balances_exact(lots, t["stock_draws"]).where("is_open")
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), cutoff) / F.lit(86_400_000_000))
    bucket = F.lit(">365")
    for lo, hi, label in reversed(AGE_BUCKETS):
        bucket = F.when((age >= lo) & (age <= hi), label).otherwise(bucket)
    return b.groupBy("inventory_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lots"),
        exact_sum(F.col("remaining_exact")).alias("q"),
        exact_sum(F.col("total_cost_exact")).alias("c"),
    ).select("inventory_id", "bucket", "lots", as_double(F.col("q")).alias("remaining_quantity"),
             as_double(F.col("c")).alias("total_cost"))


def stock_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Items whose remaining stock from totals differs from the sum of their open-lot balances."""
    t = Ledger(spark, location)
    lots, draws = t["stock_lots"], t["stock_draws"]
    ins = st.stock_in_totals_exact(lots)
    outs = st.stock_out_totals_exact(draws, lots)
    a = ins.join(outs, "inventory_id", "left").select(
        "inventory_id",
        minus(F.col("in_quantity"), F.coalesce(F.col("out_quantity"), zero())).alias("aq"),
        minus(F.col("in_cost"), F.coalesce(F.col("out_cost"), zero())).alias("ac"),
    )
    bal = st.lot_balances_exact(lots, draws)
    b = bal.groupBy("inventory_id").agg(
        F.coalesce(exact_sum(F.when(F.col("is_open"), F.col("remaining_exact"))), zero()).alias("bq"),
        F.coalesce(exact_sum(F.when(F.col("is_open"), F.col("total_cost_exact"))), zero()).alias("bc"),
    )
    j = a.join(b, "inventory_id")
    return j.where((F.col("aq") != F.col("bq")) | (F.col("ac") != F.col("bc"))).select(
        "inventory_id",
        as_double(F.col("aq")).alias("total_remaining_quantity"),
        as_double(F.col("bq")).alias("lots_remaining_quantity"),
        as_double(F.col("ac")).alias("total_remaining_cost"),
        as_double(F.col("bc")).alias("lots_remaining_cost"),
    )


def _draw_cost_per_line(draws: DataFrame, lots: DataFrame, line_key: str) -> DataFrame:
    """Per line: exact cost of its draws at lot cost, and their count.

    A hot lot serves very many lines, so its draws are costed by broadcast before they are summed.
    """
    served = draws.where(F.col(line_key).isNotNull()).select(line_key, "item_stock_in_id", "quantity")
    costed = split_join(served, lots.select("item_stock_in_id", "cost"), "item_stock_in_id", "left")
    return costed.groupBy(line_key).agg(
        exact_sum(times("quantity", "cost")).alias("line_draw_cost"), F.count(F.lit(1)).alias("line_draws"))


def batch_input_cost(spark: SparkSession, location: str) -> DataFrame:
    """Per batch: the cost of the inputs drawn for it at lot cost, beside planned and entered costs."""
    t = Ledger(spark, location)
    per_line = _draw_cost_per_line(t["stock_draws"], t["stock_lots"], "batch_order_details_id")
    per_batch = (
        t["batch_lines"].select("batch_order_details_id", "batch_order_id")
        .join(per_line, "batch_order_details_id")
        .groupBy("batch_order_id")
        .agg(exact_sum(F.col("line_draw_cost")).alias("dc"), F.sum("line_draws").alias("draw_count"))
    )
    b = t["batch_orders"].join(per_batch, "batch_order_id", "left")
    drawn = F.coalesce(F.col("dc"), zero())
    actual = F.col("actual_production_quantity")
    return b.select(
        "batch_order_id", "status",
        F.coalesce(F.col("draw_count"), F.lit(0)).cast("bigint").alias("draw_count"),
        as_double(drawn).alias("drawn_cost"),
        as_double(times("planned_production_quantity", "planned_estimated_cost_per_bottle")).alias("planned_cost"),
        "overall_batch_cost",
        F.when(actual.isNotNull() & (actual != 0), as_double(drawn) / actual).alias("unit_input_cost"),
    )


def sale_cost_of_goods(spark: SparkSession, location: str) -> DataFrame:
    """Per sale: revenue from lines, cost of goods drawn at lot cost, margin and gap to stored profit."""
    t = Ledger(spark, location)
    lines = t["sale_details"]
    amounts = lines.groupBy("sales_id").agg(exact_sum(times("quantity", "amount")).alias("la"))
    per_line = _draw_cost_per_line(t["stock_draws"], t["stock_lots"], "sales_details_id")
    goods = lines.select("sales_details_id", "sales_id").join(per_line, "sales_details_id").groupBy("sales_id").agg(
        exact_sum(F.col("line_draw_cost")).alias("gc")
    )
    s = t["sale_orders"].join(amounts, "sales_id", "left").join(goods, "sales_id", "left")
    la = F.coalesce(F.col("la"), zero())
    gc = F.coalesce(F.col("gc"), zero())
    margin = minus(la, gc)
    return s.select(
        "sales_id", "sales_type", "status", as_double(la).alias("line_amount"), as_double(gc).alias("goods_cost"),
        as_double(margin).alias("margin"), "total_profit",
        as_double(minus(dec("total_profit"), margin)).alias("profit_gap"),
    )


def channel_profit_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Sales count, amount, cost and stored profit per channel, status and month of sale."""
    s = Ledger(spark, location)["sale_orders"]
    return s.groupBy("sales_type", "status", month_start("sales_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"),
        exact_sum(dec("overall_sales_amount")).alias("a"),
        exact_sum(dec("overall_sales_cost")).alias("c"),
        exact_sum(dec("total_profit")).alias("p"),
    ).select("sales_type", "status", "month", "sales", as_double(F.col("a")).alias("amount"),
             as_double(F.col("c")).alias("cost"), as_double(F.col("p")).alias("profit"))


def supplier_spend_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Purchase spend per supplier, month and status: line totals beside stored header totals."""
    t = Ledger(spark, location)
    line_totals = t["purchase_lines"].groupBy("purchase_order_id").agg(
        exact_sum(times("quantity", "cost")).alias("lt")
    )
    po = t["purchase_orders"].join(line_totals, "purchase_order_id", "left")
    agg = po.groupBy("supplier_id", month_start("order_date").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(exact_sum(F.col("lt")), zero()).alias("ls"),
        exact_sum(dec("overall_purchase_cost")).alias("hs"),
    )
    names = t["suppliers"].select("supplier_id", "supplier_name")
    return agg.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "month", "status", "orders",
        as_double(F.col("ls")).alias("line_spend"), as_double(F.col("hs")).alias("header_spend"),
    )


def header_total_mismatch(spark: SparkSession, location: str, tolerance: float = 0.005) -> DataFrame:
    """Purchase orders and sales whose stored header total differs from the sum of their lines."""
    t = Ledger(spark, location)

    def one(headers, lines, key, stored_col, price_col, kind):
        lt = lines.groupBy(key).agg(exact_sum(times("quantity", price_col)).alias("lt"))
        h = headers.select(key, stored_col).join(lt, key, "left")
        line_total = F.coalesce(F.col("lt"), zero())
        diff = minus(dec(stored_col), line_total)
        return h.where(F.abs(diff) > F.lit(tolerance).cast("decimal(18,6)")).select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(stored_col).alias("stored"),
            as_double(line_total).alias("line_total"), as_double(diff).alias("difference"),
        )

    return one(t["purchase_orders"], t["purchase_lines"], "purchase_order_id", "overall_purchase_cost", "cost",
               "purchase").unionByName(
        one(t["sale_orders"], t["sale_details"], "sales_id", "overall_sales_amount", "amount", "sale"))


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """Per stored reference column: how many non-null values it holds and how many have no parent.

    Values are first counted per distinct key (a partial aggregate, so a hot parent is one
    row per task); the distinct keys of all 17 references are then matched against the
    keys of all parent tables in one join on (parent table, key).
    """
    return orphan_counts(Ledger(spark, location))


def orphan_counts(t: Ledger) -> DataFrame:
    """:func:`orphan_references` over any bundle of ledger tables (for example a published version)."""
    spark = t.spark
    values = []
    for child, column, parent in REFERENCES:
        values.append(t[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(
            F.count(F.lit(1)).alias("_n")).select(
            F.lit(f"{child}.{column}").alias("reference"), F.lit(parent).alias("_parent"), "_ref", "_n"))
    refs = values[0]
    for v in values[1:]:
        refs = refs.unionByName(v)
    parents = sorted({p for _, _, p in REFERENCES})
    keys = None
    for p in parents:
        k = t[p].select(F.lit(p).alias("_parent"), F.col(KEYS[p]).alias("_ref"))
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct().withColumn("_found", F.lit(True))
    per = refs.join(keys, ["_parent", "_ref"], "left").groupBy("reference").agg(
        F.sum("_n").cast("bigint").alias("checked"),
        F.sum(F.when(F.col("_found").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("orphans"),
    )
    names = spark.createDataFrame([(f"{c}.{col}",) for c, col, _ in REFERENCES], "reference string")
    return names.join(per, "reference", "left").select(
        "reference", F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"))
