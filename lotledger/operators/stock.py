"""Stock from lots and draws, valued at each lot's own unit cost.

Stock is never stored: a lot is a receipt of one item at one cost, and a draw takes a
quantity from one named lot.  Every draw counts whatever its status, and it belongs to
its lot's item even when the line it serves names another item.

Shape of the plans: draws are summed per lot first (a partial, map-side aggregate, so the
lot that carries a tenth of all draws becomes one row per task before any shuffle), then
joined one-to-one with lots, then summed per item.  Nothing is ever collected per item
or per lot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import document_code
from ..functions.money import as_double, dec, exact_sum, minus, times, total_times, zero
from .numbering import number_rows
from .skew import join_known_keys, rows_with_keys, split_join


def drawn_per_lot(draws: DataFrame) -> DataFrame:
    """item_stock_in_id, drawn (exact decimal), draw_count: one row per lot that has draws."""
    return draws.groupBy("item_stock_in_id").agg(
        exact_sum(dec("quantity")).alias("drawn"), F.count(F.lit(1)).alias("draw_count")
    )


def cost_draws(draws: DataFrame, lots: DataFrame) -> DataFrame:
    """Each draw with its lot's item and unit cost; draws naming no stored lot are dropped.

    The join is row by row, so the few lots that carry a large share of all draws are
    joined by broadcast (see :mod:`lotledger.operators.skew`).
    """
    lot_cols = lots.select("item_stock_in_id", "inventory_id", "cost")
    return (
        split_join(draws, lot_cols, "item_stock_in_id")
        .select(
            "item_stock_out_id", "item_stock_in_id", "quantity", "status",
            "batch_order_details_id", "sales_details_id", "inventory_id", "cost",
            as_double(times("quantity", "cost")).alias("draw_cost"),
        )
    )


def stock_in_totals_exact(lots: DataFrame) -> DataFrame:
    """Per item: exact received quantity and value (decimal columns in_quantity, in_cost)."""
    return lots.groupBy("inventory_id").agg(
        exact_sum(dec("quantity")).alias("in_quantity"),
        exact_sum(times("quantity", "cost")).alias("in_cost"),
    )


def stock_out_totals_exact(draws: DataFrame, lots: DataFrame) -> DataFrame:
    """Per lot item: exact drawn quantity and value at lot cost (out_quantity, out_cost).

    Σ(drawn × cost) over a lot equals cost × Σ drawn exactly, so draws are summed per lot
    before the join; the join is then one-to-one and free of the hot-lot skew.
    """
    per_lot = drawn_per_lot(draws)
    costed = per_lot.join(lots.select("item_stock_in_id", "inventory_id", "cost"), "item_stock_in_id")
    return costed.groupBy("inventory_id").agg(
        exact_sum(F.col("drawn")).alias("out_quantity"),
        exact_sum(total_times(F.col("drawn"), "cost")).alias("out_cost"),
    )


def stock_in_totals(lots: DataFrame) -> DataFrame:
    t = stock_in_totals_exact(lots)
    return t.select("inventory_id", as_double(F.col("in_quantity")).alias("quantity"),
                    as_double(F.col("in_cost")).alias("total_cost"))


def stock_out_totals(draws: DataFrame, lots: DataFrame) -> DataFrame:
    t = stock_out_totals_exact(draws, lots)
    return t.select("inventory_id", as_double(F.col("out_quantity")).alias("quantity"),
                    as_double(F.col("out_cost")).alias("total_cost"))


def item_stock_exact(items: DataFrame, lots: DataFrame, draws: DataFrame) -> DataFrame:
    """Items with exact in, out and remaining figures; items without movement get zeros."""
    ins = stock_in_totals_exact(lots)
    outs = stock_out_totals_exact(draws, lots)
    out = items.join(ins, "inventory_id", "left").join(outs, "inventory_id", "left")
    for c in ("in_quantity", "in_cost", "out_quantity", "out_cost"):
        out = out.withColumn(c, F.coalesce(F.col(c), zero()))
    return out.withColumn("remaining_quantity", minus(F.col("in_quantity"), F.col("out_quantity"))).withColumn(
        "remaining_cost", minus(F.col("in_cost"), F.col("out_cost"))
    )


def stock_summaries(df: DataFrame) -> DataFrame:
    """Pack exact figures into the three summary objects of the valuation listing."""
    return (
        df.withColumn("custom_id", document_code("IT", "id_seq"))
        .withColumn("total_stock_in", F.struct(
            as_double(F.col("in_quantity")).alias("quantity"), as_double(F.col("in_cost")).alias("total_cost")))
        .withColumn("total_stock_out", F.struct(
            as_double(F.col("out_quantity")).alias("quantity"), as_double(F.col("out_cost")).alias("total_cost")))
        .withColumn("remaining_stocks", F.struct(
            as_double(F.col("remaining_quantity")).alias("remaining_quantity"),
            as_double(F.col("remaining_cost")).alias("remaining_cost")))
    )


def lot_balances_exact(lots: DataFrame, draws: DataFrame) -> DataFrame:
    """Every lot with exact drawn (null when no draw counts), remaining and total_cost, and keep flag.

    A lot is open (``is_open``) when no draw counts against it or its drawn total differs
    from its quantity; an overdrawn lot is open with negative figures.
    """
    per_lot = drawn_per_lot(draws)
    out = lots.join(per_lot, "item_stock_in_id", "left")
    remaining = minus(dec("quantity"), F.coalesce(F.col("drawn"), zero()))
    return (
        out.withColumn("remaining_exact", remaining)
        .withColumn("total_cost_exact", total_times(remaining, "cost"))
        .withColumn("is_open", F.col("drawn").isNull() | (F.col("drawn") != dec("quantity")))
    )


def lot_balances(lots: DataFrame, draws: DataFrame) -> DataFrame:
    """Lots not exactly used up, with remaining quantity and its value."""
    b = lot_balances_exact(lots, draws).where("is_open")
    return b.select(
        "item_stock_in_id", "inventory_id", "id_seq", "cost",
        as_double(F.col("remaining_exact")).alias("remaining_quantity"),
        as_double(F.col("total_cost_exact")).alias("total_cost"),
    )


def open_lots(lots: DataFrame, draws: DataFrame, items=None) -> DataFrame:
    """Open lots of the given items (all when None), oldest first per item, with their rank.

    ``items`` is a list of inventory ids or a DataFrame with an ``inventory_id`` column;
    ids match by equality.  The rank is numbered by range slices, so an item holding a
    third of all lots is still numbered by many tasks.
    """
    if items is not None:
        if isinstance(items, DataFrame):
            lots = lots.join(items.select("inventory_id").distinct(), "inventory_id", "left_semi")
        else:
            lots = lots.where(F.col("inventory_id").isin(list(items)))
        draws = rows_with_keys(draws, lots, "item_stock_in_id")
    bal = lot_balances(lots, draws)
    ranked = number_rows(bal, ["id_seq", "item_stock_in_id"], ["inventory_id"], name="rank_in_item")
    return ranked.select(
        "inventory_id", "item_stock_in_id", "id_seq", "cost", "remaining_quantity", "total_cost",
        F.col("rank_in_item").cast("int").alias("rank_in_item"),
    ).orderBy("inventory_id", "id_seq")


def lot_totals(lots: DataFrame, draws: DataFrame) -> DataFrame:
    """Per item with lots: exact value and quantity of its open lots, and the count of all its lots."""
    b = lot_balances_exact(lots, draws)
    open_only = F.col("is_open")
    return b.groupBy("inventory_id").agg(
        F.coalesce(exact_sum(F.when(open_only, F.col("total_cost_exact"))), zero()).alias("c"),
        F.coalesce(exact_sum(F.when(open_only, F.col("remaining_exact"))), zero()).alias("q"),
        F.count(F.lit(1)).alias("count"),
    ).select(
        "inventory_id", as_double(F.col("c")).alias("overall_total_cost"),
        as_double(F.col("q")).alias("overall_total_remaining_quantity"), "count",
    )


def exclude_document_draws(draws: DataFrame, lines: DataFrame, line_key: str, has_lines: bool,
                           null_aware: bool = True) -> DataFrame:
    """Drop the draws made by one document's lines, as SQL ``NOT IN`` does.

    ``lines`` holds the document's line ids in ``line_key``.  With ``null_aware`` (the
    default) and a document that has lines, a draw whose ``line_key`` is null is dropped
    too, because ``NULL NOT IN (...)`` is not true; a document without lines drops nothing.
    """
    if not has_lines:
        return draws
    kept = draws.join(lines.select(line_key).distinct(), line_key, "left_anti")
    if null_aware:
        kept = kept.where(F.col(line_key).isNotNull())
    return kept


def _purchase_line_codes(purchase_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    po = purchase_orders.select("purchase_order_id", document_code("PO", "id_seq").alias("purchase_code"))
    return purchase_lines.select("purchase_order_details_id", "purchase_order_id").join(po, "purchase_order_id").select(
        "purchase_order_details_id", "purchase_code")


def _batch_order_codes(batch_orders: DataFrame) -> DataFrame:
    return batch_orders.select("batch_order_id", document_code("BO", "id_seq").alias("batch_code"))


def purchase_codes(lots: DataFrame, purchase_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """item_stock_in_id -> 'PO-' code of the order owning the lot's purchase line, for lots that have one."""
    return lots.select("item_stock_in_id", "purchase_order_details_id").join(
        _purchase_line_codes(purchase_lines, purchase_orders), "purchase_order_details_id").select(
        "item_stock_in_id", "purchase_code")


def batch_codes(lots: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """item_stock_in_id -> 'BO-' code of the batch that produced the lot, for lots that have one."""
    return lots.select("item_stock_in_id", "batch_order_id").join(
        _batch_order_codes(batch_orders), "batch_order_id").select("item_stock_in_id", "batch_code")


def lot_origins(lots: DataFrame, purchase_lines: DataFrame, purchase_orders: DataFrame,
                batch_orders: DataFrame) -> DataFrame:
    """Every lot with the kind and code of what it came from; most lots lack one of the two keys."""
    origin = (
        F.when(F.col("purchase_order_details_id").isNotNull(), "purchase")
        .when(F.col("batch_order_id").isNotNull(), "batch")
        .otherwise("none")
    )
    lots = lots.select("item_stock_in_id", "inventory_id", "purchase_order_details_id", "batch_order_id")
    coded = join_known_keys(lots, _purchase_line_codes(purchase_lines, purchase_orders),
                            "purchase_order_details_id", "item_stock_in_id")
    coded = join_known_keys(coded, _batch_order_codes(batch_orders), "batch_order_id", "item_stock_in_id")
    return coded.select("item_stock_in_id", "inventory_id", origin.alias("origin"), "purchase_code", "batch_code")
