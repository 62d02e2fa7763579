"""Applying admitted changes to the ledger tables as set operations.

Every operator is pure: it takes frames of admitted changes (with typed documents, see
:mod:`lotledger.sources.changes`) and current tables, and returns new rows or the keys to
remove.  Writing is left to :mod:`lotledger.sources.versions`.

Keys of new rows are derived from (table, change_id, position), so re-running a job on
the same input produces the same keys and adding them again changes nothing.  Running
numbers continue each table: the stored maximum plus the change's rank in (ts, change_id)
order, numbered by range slices rather than in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_iso_instant
from ..functions.money import as_double, dec, exact_sum
from ..functions.text import full_name
from ..schema import CASCADES, DEFAULT_ITEM_TYPE, KEYS, TABLES
from .numbering import number_rows, reliable_checkpoint
from .skew import filter_join


def new_key(table: str, *parts: Column | str) -> Column:
    """A UUID-shaped key derived from the table name and the given columns."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.sha2(F.concat_ws(":", F.lit(table), *[c.cast("string") for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def max_seq(table: DataFrame) -> DataFrame:
    """One row: the table's highest running number (0 when empty)."""
    return table.agg(F.coalesce(F.max("id_seq"), F.lit(0)).cast("bigint").alias("_base"))


def continue_numbers(rows: DataFrame, stored: DataFrame, order_by: list, name: str = "id_seq") -> DataFrame:
    """Number ``rows`` after the stored table's maximum, in ``order_by`` order."""
    ranked = number_rows(rows, order_by, name="_rank")
    base = max_seq(stored).scalar()
    return ranked.withColumn(name, (base + F.col("_rank")).cast("bigint")).drop("_rank")


def _ts_or(text: Column, fallback: Column) -> Column:
    return F.coalesce(parse_iso_instant(text), fallback)


def _conform(df: DataFrame, table: str, extra: list[str] = ()) -> DataFrame:
    cols = [F.col(f.name).cast(f.dataType) for f in TABLES[table].fields]
    return df.select(*extra, *cols)


# ---- inserts --------------------------------------------------------------------------


def insert_suppliers(accepted: DataFrame, suppliers: DataFrame) -> DataFrame:
    """New supplier rows (with change_id) from accepted supplier posts."""
    d = F.col("doc")
    rows = accepted.select(
        "change_id", "ts", new_key("suppliers", "change_id").alias("supplier_id"),
        d["supplier_name"].alias("supplier_name"), d["supplier_address"].alias("supplier_address"),
        d["contact_name"].alias("contact_name"), d["contact_no"].alias("contact_no"),
        d["contact_email"].alias("contact_email"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    return _conform(continue_numbers(rows, suppliers, ["ts", "change_id"]), "suppliers", ["change_id"])


def insert_items(accepted: DataFrame, items: DataFrame) -> DataFrame:
    """New catalogue items from accepted item posts; type defaults to ingredient, description to ''."""
    d = F.col("doc")
    rows = accepted.select(
        "change_id", "ts", new_key("catalog_items", "change_id").alias("inventory_id"),
        d["item_name"].alias("item_name"),
        F.coalesce(d["item_description"], F.lit("")).alias("item_description"),
        F.coalesce(d["item_type"], F.lit(DEFAULT_ITEM_TYPE)).alias("item_type"),
        d["item_measurement"].alias("item_measurement"), d["item_measurement_type"].alias("item_measurement_type"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    return _conform(continue_numbers(rows, items, ["ts", "change_id"]), "catalog_items", ["change_id"])


def insert_users(accepted: DataFrame) -> DataFrame:
    """New staff accounts with a normalised full name; no password is kept."""
    d = F.col("doc")
    rows = accepted.select(
        "change_id", new_key("staff_users", "change_id").alias("user_id"),
        d["first_name"].alias("first_name"), d["middle_name"].alias("middle_name"), d["last_name"].alias("last_name"),
        d["role"].alias("role"), d["email"].alias("email"), d["mobile_no"].alias("mobile_no"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    return _conform(rows.withColumn("full_name", full_name()), "staff_users", ["change_id"])


def _lines(accepted: DataFrame, list_field: str) -> DataFrame:
    """One row per sent line: change_id, ts, actor, header key, line position and the line struct."""
    return accepted.select("change_id", "ts", "actor_user_id", "_header_id",
                           F.posexplode(F.col(f"doc.{list_field}")).alias("position", "line"))


def _draws(lines: DataFrame) -> DataFrame:
    return lines.select("change_id", "ts", "position", "_line_id",
                        F.posexplode(F.col("line.items_stock_out")).alias("draw_position", "draw"))


def draw_rows(draws: DataFrame, line_column: str) -> DataFrame:
    """stock_draws rows (with change_id, positions and ts) for posted draws, not yet numbered."""
    other = "batch_order_details_id" if line_column == "sales_details_id" else "sales_details_id"
    return draws.select(
        "change_id", "ts", "position", "draw_position",
        new_key("stock_draws", "change_id", "position", "draw_position").alias("item_stock_out_id"),
        F.col("draw.quantity").alias("quantity"), F.coalesce(F.col("draw.status"), F.lit("pending")).alias("status"),
        F.col("draw.item_stock_in_id").alias("item_stock_in_id"),
        F.col("_line_id").alias(line_column), F.lit(None).cast("string").alias(other),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )


def number_draws(raw: DataFrame, stock_draws: DataFrame) -> DataFrame:
    """Number new draws after the stored ones, in (ts, change_id, line, draw) order."""
    numbered = continue_numbers(raw, stock_draws, ["ts", "change_id", "position", "draw_position"])
    return _conform(numbered, "stock_draws", ["change_id", "position", "draw_position"])


def insert_purchase_orders(accepted: DataFrame, orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, lines) of accepted purchase posts; the actor orders; no stock is posted."""
    d = F.col("doc")
    acc = accepted.withColumn("_header_id", new_key("purchase_orders", "change_id"))
    heads = acc.select(
        "change_id", "ts", F.col("_header_id").alias("purchase_order_id"), d["supplier_id"].alias("supplier_id"),
        F.coalesce(d["status"], F.lit("pending")).alias("status"), F.col("actor_user_id").alias("order_by_user_id"),
        d["overall_purchase_cost"].alias("overall_purchase_cost"),
        _ts_or(d["order_date"], F.col("ts")).alias("order_date"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    heads = _conform(continue_numbers(heads, orders, ["ts", "change_id"]), "purchase_orders", ["change_id"])
    ls = _lines(acc, "purchase_order_details").select(
        "change_id", "ts", "position",
        new_key("purchase_lines", "change_id", "position").alias("purchase_order_details_id"),
        F.col("line.quantity").alias("quantity"), F.col("line.cost").alias("cost"),
        F.col("line.inventory_id").alias("inventory_id"), F.col("_header_id").alias("purchase_order_id"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    ls = _conform(continue_numbers(ls, lines, ["ts", "change_id", "position"]), "purchase_lines",
                  ["change_id", "position"])
    return heads, ls


def insert_batch_orders(accepted: DataFrame, orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(headers, lines, raw draws) of accepted batch posts; inputs leave stock at creation.

    Draws are returned unnumbered (see :func:`number_draws`) so that draws of batches and
    sales created together share one numbering.
    """
    d = F.col("doc")
    acc = accepted.withColumn("_header_id", new_key("batch_orders", "change_id"))
    heads = acc.select(
        "change_id", "ts", F.col("_header_id").alias("batch_order_id"), d["inventory_id"].alias("inventory_id"),
        F.col("actor_user_id").alias("order_by_user_id"), F.coalesce(d["status"], F.lit("pending")).alias("status"),
        d["overall_batch_cost"].alias("overall_batch_cost"),
        d["planned_production_quantity"].alias("planned_production_quantity"),
        d["planned_estimated_cost_per_bottle"].alias("planned_estimated_cost_per_bottle"),
        d["actual_production_quantity"].alias("actual_production_quantity"),
        d["actual_estimated_cost_per_bottle"].alias("actual_estimated_cost_per_bottle"),
        parse_iso_instant(d["processing_start_date"]).alias("processing_start_date"),
        parse_iso_instant(d["processing_end_date"]).alias("processing_end_date"),
        parse_iso_instant(d["planned_date"]).alias("planned_date"),
        parse_iso_instant(d["actual_date"]).alias("actual_date"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    heads = _conform(continue_numbers(heads, orders, ["ts", "change_id"]), "batch_orders", ["change_id"])
    sent = _lines(acc, "batch_order_details").withColumn(
        "_line_id", new_key("batch_lines", "change_id", "position"))
    ls = sent.select(
        "change_id", "ts", "position", F.col("_line_id").alias("batch_order_details_id"),
        F.col("line.quantity").alias("quantity"), F.col("line.inventory_id").alias("inventory_id"),
        F.col("_header_id").alias("batch_order_id"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    ls = _conform(continue_numbers(ls, lines, ["ts", "change_id", "position"]), "batch_lines", ["change_id", "position"])
    ds = draw_rows(_draws(sent), "batch_order_details_id")
    return heads, ls, ds


def insert_sales(accepted: DataFrame, sales: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(headers, lines, raw draws) of accepted sale posts; totals and profit are stored as sent."""
    d = F.col("doc")
    acc = accepted.withColumn("_header_id", new_key("sale_orders", "change_id"))
    heads = acc.select(
        "change_id", "ts", F.col("_header_id").alias("sales_id"), F.col("actor_user_id").alias("created_by_user_id"),
        d["overall_sales_cost"].alias("overall_sales_cost"), d["overall_sales_amount"].alias("overall_sales_amount"),
        d["total_profit"].alias("total_profit"), _ts_or(d["sales_date"], F.col("ts")).alias("sales_date"),
        d["seller_name"].alias("seller_name"), d["notes"].alias("notes"), d["sales_type"].alias("sales_type"),
        F.coalesce(d["status"], F.lit("pending")).alias("status"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    heads = _conform(continue_numbers(heads, sales, ["ts", "change_id"]), "sale_orders", ["change_id"])
    sent = _lines(acc, "sales_details").withColumn("_line_id", new_key("sale_details", "change_id", "position"))
    ls = sent.select(
        "change_id", "ts", "position", F.col("_line_id").alias("sales_details_id"),
        F.col("line.quantity").alias("quantity"), F.col("line.amount").alias("amount"),
        F.col("line.inventory_id").alias("inventory_id"), F.col("_header_id").alias("sales_id"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    ls = _conform(continue_numbers(ls, lines, ["ts", "change_id", "position"]), "sale_details", ["change_id", "position"])
    ds = draw_rows(_draws(sent), "sales_details_id")
    return heads, ls, ds


def document_counts(heads: DataFrame, draws: DataFrame, key: str) -> DataFrame:
    """Per created document: how many lines and draws were written and the exact drawn quantity."""
    per = draws.groupBy("change_id").agg(
        F.count(F.lit(1)).cast("int").alias("draw_count"), exact_sum(dec("quantity")).alias("_dq"))
    return heads.join(per, "change_id", "left").select(
        "change_id", F.coalesce("draw_count", F.lit(0)).alias("draw_count"),
        as_double(F.coalesce(F.col("_dq"), F.lit(0).cast("decimal(38,12)"))).alias("drawn_quantity"),
    )


# ---- master-row patches ---------------------------------------------------------------

# Columns that may never be null: an explicit null sent for them changes nothing.
NEVER_NULL = {
    "suppliers": {"supplier_name", "contact_name", "contact_no"},
    "catalog_items": {"item_name", "item_description", "item_type", "item_measurement", "item_measurement_type"},
}


def patch_master_rows(table: DataFrame, name: str, patches: DataFrame, fields: list[str]) -> DataFrame:
    """Final state of every patched row: per field, the value of the last patch that sent it.

    Patches apply in (ts, change_id) order, and a later patch of a field overwrites an
    earlier one, so the result per field is the value sent by the latest patch that sent
    it.  That is an aggregate (``max_by``), not a sequential loop, so a row patched very
    often is combined map-side like any other group.
    """
    key = KEYS[name]
    order = F.struct("ts", "change_id")
    aggs = [F.max("ts").alias("updated_at"), F.count(F.lit(1)).cast("int").alias("patches")]
    for f in fields:
        was_sent = F.array_contains("sent_fields", f)
        if f in NEVER_NULL.get(name, set()):
            was_sent = was_sent & F.col(f"doc.{f}").isNotNull()
        aggs.append(F.max(F.when(was_sent, order)).alias(f"_sent_{f}"))
        aggs.append(F.max_by(F.col(f"doc.{f}"), F.when(was_sent, order)).alias(f"_new_{f}"))
    per = patches.groupBy(F.col("target_id").alias(key)).agg(*aggs)
    joined = table.drop("updated_at").join(per, key)
    out = joined
    for f in fields:
        out = out.withColumn(f, F.when(F.col(f"_sent_{f}").isNotNull(), F.col(f"_new_{f}")).otherwise(F.col(f)))
    return out.select(*[f.name for f in TABLES[name].fields], "patches")


def replace_rows(table: DataFrame, name: str, updated: DataFrame) -> DataFrame:
    """``table`` with the rows of ``updated`` (matched on the key) replaced."""
    key = KEYS[name]
    cols = [f.name for f in TABLES[name].fields]
    return filter_join(table, updated, key, "left_anti").select(*cols).unionByName(updated.select(*cols))


def unstored_rows(table: DataFrame, name: str, new: DataFrame) -> DataFrame:
    """The new rows whose keys ``table`` does not hold yet, in the table's columns.

    The table is searched for the new keys first: it then needs no shuffle when they are few.
    """
    key = KEYS[name]
    cols = [f.name for f in TABLES[name].fields]
    held = filter_join(table.select(key), new, key, "left_semi")
    return new.select(*cols).join(held, key, "left_anti").select(*cols)


def append_rows(table: DataFrame, name: str, new: DataFrame) -> DataFrame:
    """``table`` plus the new rows whose keys it does not hold yet (a replay adds nothing).

    The table is searched once, not each time the result is read.
    """
    return table.select(*TABLES[name].names).unionByName(reliable_checkpoint(unstored_rows(table, name, new)))


# ---- cascading deletes ----------------------------------------------------------------

ORDER = ["staff_users", "suppliers", "catalog_items", "purchase_orders", "purchase_lines", "batch_orders",
         "batch_lines", "sale_orders", "sale_details", "stock_lots", "stock_draws"]


def cascade_keys(tables: dict[str, DataFrame], roots: dict[str, DataFrame], keep=None) -> dict[str, DataFrame]:
    """Keys removed from every table when ``roots`` (table -> frame of keys in column ``key``) go.

    The delete graph has no cycle, so one pass in dependency order reaches every
    dependant: a table's removed keys are its roots plus its rows referencing a removed
    parent, found with semi joins.  No loop or action is needed to reach a fixed point.
    ``keep`` (for example a checkpoint) is applied to each table's removed keys as soon as
    they are known, so the next level down reads them instead of recomputing the levels above.
    """
    parents: dict[str, list[tuple[str, str]]] = {}
    for parent, children in CASCADES.items():
        for child, column in children:
            parents.setdefault(child, []).append((parent, column))
    removed: dict[str, DataFrame] = {}
    for name in ORDER:
        key = KEYS[name]
        parts = []
        if name in roots:
            parts.append(roots[name].select(F.col("key")))
        for parent, column in parents.get(name, []):
            if parent in removed:
                gone = removed[parent].select(F.col("key").alias(column))
                parts.append(filter_join(tables[name].select(*{key, column}), gone, column, "left_semi").select(F.col(key).alias("key")))
        if parts:
            keys = reduce(lambda a, b: a.unionByName(b), parts).where(F.col("key").isNotNull()).distinct()
            removed[name] = keep(keys) if keep else keys
    return removed


def remove_keys(table: DataFrame, name: str, keys: DataFrame | None) -> DataFrame:
    if keys is None:
        return table
    return filter_join(table, keys.select(F.col("key").alias(KEYS[name])), KEYS[name], "left_anti")
