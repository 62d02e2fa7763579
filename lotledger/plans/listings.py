"""The listings and pickers of the ledger: searchable, day-filtered, nested documents.

Each job takes a SparkSession and the table folder.  Search is a case-insensitive literal
substring match; day bounds are whole UTC days, inclusive.  Listings and pickers return every
matching row unless ``take`` is given.  Then they return one page, newest first, with the
number of all matching rows as ``count``; rows are paged before anything is nested.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import document_code
from ..functions.dates import created_between
from ..functions.text import contains_text, item_label
from ..operators.filters import filter_all, filter_ids, filter_item_type, page_rows, search_by_parent, with_count
from ..operators.nesting import attach_parent, nest_children
from ..operators.skew import split_join
from ..schema import CODE_PREFIXES, KEYS, TABLES
from ..sources.tables import Ledger

USER_COLUMNS = [f.name for f in TABLES["staff_users"].fields]


def _labels(items: DataFrame) -> DataFrame:
    return items.select("inventory_id", item_label().alias("complete_item_name"))


def _page(df: DataFrame, page: int, take: int | None) -> DataFrame:
    """One page of the rows, with the count of all of them; every row, without a count, if ``take`` is None."""
    return df if take is None else with_count(page_rows(df, "id_seq", page, take), df)


def _count(take: int | None) -> list[str]:
    return [] if take is None else ["count"]


def list_suppliers(spark: SparkSession, location: str, search: str | None = None, start=None, end=None,
                   page: int = 1, take: int | None = None) -> DataFrame:
    """Suppliers matching the search on supplier or contact name, with their SP- codes, newest first."""
    s = Ledger(spark, location)["suppliers"]
    s = filter_all(s, [contains_text(["supplier_name", "contact_name"], search),
                       created_between("created_at", start, end)])
    s = _page(s, page, take)
    return s.select(
        "supplier_id", "id_seq", document_code("SP", "id_seq").alias("custom_id"), "supplier_name",
        "supplier_address", "contact_name", "contact_no", "contact_email", "created_at", "updated_at", *_count(take),
    ).orderBy(F.col("id_seq").desc())


def list_purchase_orders(spark: SparkSession, location: str, search: str | None = None, start=None, end=None,
                         page: int = 1, take: int | None = None) -> DataFrame:
    """Purchase orders with code, supplier, ordering user, and lines with totals and item labels."""
    t = Ledger(spark, location)
    po = filter_all(t["purchase_orders"], [created_between("created_at", start, end)])
    po = search_by_parent(po, t["suppliers"], "supplier_id", ["supplier_name", "contact_name"], search)
    po = _page(po, page, take)
    lines = t["purchase_lines"]
    if take is not None:
        lines = lines.join(po.select("purchase_order_id"), "purchase_order_id", "left_semi")
    lines = split_join(lines, _labels(t["catalog_items"]), "inventory_id", "left")
    out = nest_children(
        po, lines, "purchase_order_id",
        ["purchase_order_details_id", "inventory_id", "quantity", "cost",
         (F.col("quantity") * F.col("cost")).alias("total_cost"), "complete_item_name"],
        "purchase_order_details",
    )
    out = attach_parent(out, t["suppliers"], "supplier_id",
                        ["contact_name", "contact_no", "supplier_id", "supplier_name"], "supplier")
    out = attach_parent(out, t["staff_users"], "order_by_user_id", USER_COLUMNS, "order_by", "user_id")
    return out.select(
        "purchase_order_id", document_code("PO", "id_seq").alias("custom_id"), "id_seq", "status", "supplier",
        "purchase_order_details", "overall_purchase_cost", "order_by", "order_date", "created_at", *_count(take),
    )


def list_sales(spark: SparkSession, location: str, start=None, end=None, page: int = 1,
               take: int | None = None) -> DataFrame:
    """Sales with code, seller, channel, stored totals and profit, creator's name and lines."""
    t = Ledger(spark, location)
    s = _page(filter_all(t["sale_orders"], [created_between("created_at", start, end)]), page, take)
    lines = t["sale_details"]
    if take is not None:
        lines = lines.join(s.select("sales_id"), "sales_id", "left_semi")
    lines = split_join(lines, _labels(t["catalog_items"]), "inventory_id", "left")
    out = nest_children(
        s, lines, "sales_id",
        ["sales_details_id", "inventory_id", "quantity", "amount",
         (F.col("quantity") * F.col("amount")).alias("total_amount"), "complete_item_name"],
        "sales_details",
    )
    users = t["staff_users"].select(F.col("user_id").alias("created_by_user_id"), F.col("full_name").alias("created_by"))
    out = out.join(users, "created_by_user_id", "left")
    return out.select(
        "sales_id", document_code("SA", "id_seq").alias("custom_id"), "id_seq", "status", "seller_name",
        "sales_date", "sales_type", "overall_sales_cost", "overall_sales_amount", "total_profit", "notes",
        "created_by", "created_at", "sales_details", *_count(take),
    )


DRAW_COLUMNS = [f.name for f in TABLES["stock_draws"].fields]


def list_batch_orders(spark: SparkSession, location: str, search: str | None = None, start=None, end=None,
                      page: int = 1, take: int | None = None) -> DataFrame:
    """Batches with code, product label, user, planned and actual figures, and lines with their draws.

    The search matches the product's item name.  Draws are nested under their batch line,
    lines under their batch; both levels are collected per document only.
    """
    t = Ledger(spark, location)
    b = filter_all(t["batch_orders"], [created_between("created_at", start, end)])
    b = search_by_parent(b, t["catalog_items"], "inventory_id", ["item_name"], search)
    b = _page(b, page, take)
    labels = _labels(t["catalog_items"])
    lines = t["batch_lines"]
    draws = t["stock_draws"].where(F.col("batch_order_details_id").isNotNull())
    if take is not None:
        lines = lines.join(b.select("batch_order_id"), "batch_order_id", "left_semi")
        draws = draws.join(lines.select("batch_order_details_id"), "batch_order_details_id", "left_semi")
    lines = nest_children(lines, draws, "batch_order_details_id", DRAW_COLUMNS, "items_stock_out")
    lines = split_join(lines, labels, "inventory_id", "left")
    product = labels.select("inventory_id", F.struct("complete_item_name").alias("product"))
    out = nest_children(
        split_join(b, product, "inventory_id", "left"), lines, "batch_order_id",
        ["inventory_id", "quantity", "batch_order_details_id", "items_stock_out",
         F.struct("complete_item_name").alias("inventory")],
        "batch_order_details",
    )
    out = attach_parent(out, t["staff_users"], "order_by_user_id", USER_COLUMNS, "order_by", "user_id")
    return out.select(
        document_code("BO", "id_seq").alias("custom_id"), "id_seq", "status", "inventory_id", "product",
        "batch_order_details", "overall_batch_cost", "batch_order_id", "order_by", "actual_date",
        "actual_production_quantity", "actual_estimated_cost_per_bottle", "planned_date",
        "planned_production_quantity", "planned_estimated_cost_per_bottle", "created_at", *_count(take),
    )


def supplier_options(spark: SparkSession, location: str, search: str | None = None, include=None,
                     exclude=None, page: int = 1, take: int | None = None) -> DataFrame:
    """Value and label pairs of suppliers for pickers."""
    s = Ledger(spark, location)["suppliers"]
    s = filter_all(s, [contains_text(["supplier_name", "contact_name"], search)])
    s = _page(filter_ids(s, "supplier_id", include, exclude), page, take)
    return s.select(F.col("supplier_id").alias("value"), F.col("supplier_name").alias("label"), "contact_no",
                    *_count(take))


def item_options(spark: SparkSession, location: str, search: str | None = None, item_type: str | None = None,
                 include=None, exclude=None, page: int = 1, take: int | None = None) -> DataFrame:
    """Value and label pairs of catalogue items, searchable by name, optionally of one type."""
    items = Ledger(spark, location)["catalog_items"]
    items = filter_item_type(filter_all(items, [contains_text(["item_name"], search)]), item_type)
    items = _page(filter_ids(items, "inventory_id", include, exclude), page, take)
    return items.select(F.col("inventory_id").alias("value"), item_label().alias("label"), *_count(take))


def purchase_order_options(spark: SparkSession, location: str, search: str | None = None, include=None,
                           exclude=None, page: int = 1, take: int | None = None) -> DataFrame:
    """Value and PO- code pairs of purchase orders, searchable by supplier."""
    t = Ledger(spark, location)
    po = search_by_parent(t["purchase_orders"], t["suppliers"], "supplier_id", ["supplier_name", "contact_name"],
                          search)
    po = _page(filter_ids(po, "purchase_order_id", include, exclude), page, take)
    return po.select(F.col("purchase_order_id").alias("value"), document_code("PO", "id_seq").alias("label"),
                     *_count(take))


def batch_order_options(spark: SparkSession, location: str, search: str | None = None, include=None,
                        exclude=None, page: int = 1, take: int | None = None) -> DataFrame:
    """Value and BO- code pairs of batches, searchable by product name."""
    t = Ledger(spark, location)
    b = search_by_parent(t["batch_orders"], t["catalog_items"], "inventory_id", ["item_name"], search)
    b = _page(filter_ids(b, "batch_order_id", include, exclude), page, take)
    return b.select(F.col("batch_order_id").alias("value"), document_code("BO", "id_seq").alias("label"),
                    *_count(take))


def account_times(changes: DataFrame) -> DataFrame:
    """Per account: latest login and latest password change among account events, and the event count."""
    ev = changes.where(F.col("entity") == "account").dropDuplicates(["change_id"])
    return ev.groupBy(F.col("target_id").alias("user_id")).agg(
        F.max(F.when(F.col("op") == "login", F.col("ts"))).alias("last_login_at"),
        F.max(F.when(F.col("op") == "change_password", F.col("ts"))).alias("last_change_password_at"),
        F.count(F.lit(1)).alias("events"),
    )


def user_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Every staff account with its last login and last password change."""
    t = Ledger(spark, location)
    times = account_times(t["change_requests"]).drop("events")
    return t["staff_users"].join(times, "user_id", "left").select(*USER_COLUMNS, "last_login_at",
                                                                  "last_change_password_at")


def record_account_events(spark: SparkSession, location: str) -> DataFrame:
    """Per known account with events: latest login, latest password change and number of events."""
    t = Ledger(spark, location)
    times = account_times(t["change_requests"])
    return times.join(t["staff_users"].select("user_id"), "user_id", "left_semi").select(
        "user_id", "last_login_at", "last_change_password_at", "events"
    )


LISTED = [
    ("suppliers", "suppliers"), ("items", "catalog_items"), ("purchase_orders", "purchase_orders"),
    ("batch_orders", "batch_orders"), ("sales", "sale_orders"),
]


def listing_counts(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """The match count of every listing under one pair of creation-day bounds."""
    t = Ledger(spark, location)
    parts = [
        filter_all(t[table], [created_between("created_at", start, end)]).agg(
            F.count(F.lit(1)).alias("count")
        ).select(F.lit(name).alias("listing"), "count")
        for name, table in LISTED
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _matches(t: Ledger, search: str | None, start, end) -> dict[str, DataFrame]:
    """For every listing and picker, the rows that match: id_seq, value and label."""
    s, i, po, b = t["suppliers"], t["catalog_items"], t["purchase_orders"], t["batch_orders"]
    of_supplier = search_by_parent(po, s, "supplier_id", ["supplier_name", "contact_name"], search)
    of_product = search_by_parent(b, i, "inventory_id", ["item_name"], search)
    suppliers = filter_all(s, [contains_text(["supplier_name", "contact_name"], search)])
    days = [created_between("created_at", start, end)]

    def rows(df: DataFrame, table: str, label: Column | None = None) -> DataFrame:
        label = document_code(CODE_PREFIXES[table], "id_seq") if label is None else label
        return df.select("id_seq", F.col(KEYS[table]).alias("value"), label.alias("label"))

    return {
        "suppliers": rows(filter_all(suppliers, days), "suppliers"),
        "items": rows(filter_all(i, [contains_text(["item_name", "item_type"], search), *days]), "catalog_items"),
        "purchase_orders": rows(filter_all(of_supplier, days), "purchase_orders"),
        "batch_orders": rows(filter_all(of_product, days), "batch_orders"),
        "sales": rows(filter_all(t["sale_orders"], days), "sale_orders"),
        "supplier_options": rows(suppliers, "suppliers", F.col("supplier_name")),
        "item_options": rows(filter_all(i, [contains_text(["item_name"], search)]), "catalog_items", item_label()),
        "purchase_order_options": rows(of_supplier, "purchase_orders"),
        "batch_order_options": rows(of_product, "batch_orders"),
    }


def listing_pages(spark: SparkSession, location: str, search: str | None = None, start=None, end=None,
                  page: int = 1, take: int = 5) -> DataFrame:
    """One page of every listing and picker, newest first, as values and labels, each with the number of all its matches.

    Day bounds apply to the listings only, and the search to all but sales.  A page past the end is empty.
    """
    pages = []
    for name, matching in _matches(Ledger(spark, location), search, start, end).items():
        # At most ``take`` rows come together.
        newest = F.reverse(F.array_sort(F.collect_list(F.struct("id_seq", "value", "label"))))
        shown = page_rows(matching, "id_seq", page, take).agg(newest.alias("rows"))
        pages.append(with_count(shown, matching).select(
            F.lit(name).alias("listing"), "count", F.transform("rows", lambda r: F.struct(r.value.alias("value"), r.label.alias("label"))).alias("results")))
    return reduce(DataFrame.unionByName, pages)
