"""Declared shape of the lot ledger: tables, keys, enumerations and references.

Everything that reads or checks a table (loading, integrity audits, cascading
deletes, validation) takes its facts from here, so a schema change is made once.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampNTZType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


TIMES = (("created_at", TS), ("updated_at", TS))

TABLES: dict[str, StructType] = {
    "staff_users": _struct(
        ("user_id", S), ("first_name", S), ("middle_name", S), ("last_name", S),
        ("full_name", S), ("role", S), ("email", S), ("mobile_no", S), *TIMES,
    ),
    "suppliers": _struct(
        ("supplier_id", S), ("id_seq", L), ("supplier_name", S), ("supplier_address", S),
        ("contact_name", S), ("contact_no", S), ("contact_email", S), *TIMES,
    ),
    "catalog_items": _struct(
        ("inventory_id", S), ("id_seq", L), ("item_name", S), ("item_description", S),
        ("item_type", S), ("item_measurement", D), ("item_measurement_type", S), *TIMES,
    ),
    "purchase_orders": _struct(
        ("purchase_order_id", S), ("id_seq", L), ("supplier_id", S), ("status", S),
        ("order_by_user_id", S), ("overall_purchase_cost", D), ("order_date", TS), *TIMES,
    ),
    "purchase_lines": _struct(
        ("purchase_order_details_id", S), ("id_seq", L), ("quantity", D), ("cost", D),
        ("inventory_id", S), ("purchase_order_id", S), *TIMES,
    ),
    "batch_orders": _struct(
        ("batch_order_id", S), ("id_seq", L), ("inventory_id", S), ("order_by_user_id", S),
        ("status", S), ("overall_batch_cost", D), ("planned_production_quantity", D),
        ("planned_estimated_cost_per_bottle", D), ("actual_production_quantity", D),
        ("actual_estimated_cost_per_bottle", D), ("processing_start_date", TS),
        ("processing_end_date", TS), ("planned_date", TS), ("actual_date", TS), *TIMES,
    ),
    "batch_lines": _struct(
        ("batch_order_details_id", S), ("id_seq", L), ("quantity", D), ("inventory_id", S),
        ("batch_order_id", S), *TIMES,
    ),
    "sale_orders": _struct(
        ("sales_id", S), ("id_seq", L), ("created_by_user_id", S), ("overall_sales_cost", D),
        ("overall_sales_amount", D), ("total_profit", D), ("sales_date", TS), ("seller_name", S),
        ("notes", S), ("sales_type", S), ("status", S), *TIMES,
    ),
    "sale_details": _struct(
        ("sales_details_id", S), ("id_seq", L), ("quantity", D), ("amount", D),
        ("inventory_id", S), ("sales_id", S), *TIMES,
    ),
    "stock_lots": _struct(
        ("item_stock_in_id", S), ("id_seq", L), ("quantity", D), ("cost", D),
        ("purchase_order_details_id", S), ("batch_order_id", S), ("inventory_id", S), *TIMES,
    ),
    "stock_draws": _struct(
        ("item_stock_out_id", S), ("id_seq", L), ("quantity", D), ("status", S),
        ("item_stock_in_id", S), ("batch_order_details_id", S), ("sales_details_id", S), *TIMES,
    ),
    "change_requests": _struct(
        ("change_id", L), ("actor_user_id", S), ("ts", TS), ("entity", S), ("op", S),
        ("target_id", S), ("document", S),
    ),
}

# The eleven stored ledger tables (everything but the incoming change requests).
LEDGER_TABLES = [t for t in TABLES if t != "change_requests"]

# Primary key of each table: its first column.
KEYS = {name: schema.fields[0].name for name, schema in TABLES.items()}

# Change-request entity name -> stored table.
ENTITY_TABLES = {
    "supplier": "suppliers",
    "item": "catalog_items",
    "user": "staff_users",
    "purchase_order": "purchase_orders",
    "batch_order": "batch_orders",
    "sale": "sale_orders",
}

# Display-code prefixes of the master rows and documents, by table.
CODE_PREFIXES = {
    "suppliers": "SP",
    "catalog_items": "IT",
    "purchase_orders": "PO",
    "batch_orders": "BO",
    "sale_orders": "SA",
}

# Enumerations of the data model; the first value of a list is the column default where one exists.
PURCHASE_STATUSES = ["pending", "returned", "cancelled", "completed"]
BATCH_STATUSES = ["pending", "in_progress", "returned", "cancelled", "completed"]
SALE_STATUSES = ["pending", "shipped", "returned", "cancelled", "refunded", "completed"]
DRAW_STATUSES = ["pending", "returned", "used"]
SALES_CHANNELS = ["walk_in", "shopee", "lazada", "tiktok", "facebook"]
ITEM_TYPES = ["product", "equipment", "ingredient", "cleaning_material"]
UNITS = ["kg", "g", "mg", "t", "lb", "oz", "L", "mL", "gal"]
ROLES = ["user", "admin", "superadmin"]

DEFAULT_ITEM_TYPE = "ingredient"

ENTITY_STATUSES = {
    "purchase_order": PURCHASE_STATUSES,
    "batch_order": BATCH_STATUSES,
    "sale": SALE_STATUSES,
}

# Every stored reference (child table, column, parent table).  A parent is matched on its key.
REFERENCES: list[tuple[str, str, str]] = [
    ("purchase_orders", "supplier_id", "suppliers"),
    ("purchase_orders", "order_by_user_id", "staff_users"),
    ("purchase_lines", "inventory_id", "catalog_items"),
    ("purchase_lines", "purchase_order_id", "purchase_orders"),
    ("batch_orders", "inventory_id", "catalog_items"),
    ("batch_orders", "order_by_user_id", "staff_users"),
    ("batch_lines", "inventory_id", "catalog_items"),
    ("batch_lines", "batch_order_id", "batch_orders"),
    ("sale_orders", "created_by_user_id", "staff_users"),
    ("sale_details", "inventory_id", "catalog_items"),
    ("sale_details", "sales_id", "sale_orders"),
    ("stock_lots", "inventory_id", "catalog_items"),
    ("stock_lots", "purchase_order_details_id", "purchase_lines"),
    ("stock_lots", "batch_order_id", "batch_orders"),
    ("stock_draws", "item_stock_in_id", "stock_lots"),
    ("stock_draws", "batch_order_details_id", "batch_lines"),
    ("stock_draws", "sales_details_id", "sale_details"),
]

# References along which a delete cascades to the child rows (parent table -> [(child, column)]).
# Users cascade to their documents too; the change job never deletes users, but the graph is whole.
CASCADES: dict[str, list[tuple[str, str]]] = {
    "staff_users": [
        ("purchase_orders", "order_by_user_id"),
        ("batch_orders", "order_by_user_id"),
        ("sale_orders", "created_by_user_id"),
    ],
    "suppliers": [("purchase_orders", "supplier_id")],
    "catalog_items": [
        ("purchase_lines", "inventory_id"),
        ("batch_orders", "inventory_id"),
        ("batch_lines", "inventory_id"),
        ("sale_details", "inventory_id"),
        ("stock_lots", "inventory_id"),
    ],
    "purchase_orders": [("purchase_lines", "purchase_order_id")],
    "purchase_lines": [("stock_lots", "purchase_order_details_id")],
    "batch_orders": [("batch_lines", "batch_order_id"), ("stock_lots", "batch_order_id")],
    "sale_orders": [("sale_details", "sales_id")],
    "stock_lots": [("stock_draws", "item_stock_in_id")],
    "batch_lines": [("stock_draws", "batch_order_details_id")],
    "sale_details": [("stock_draws", "sales_details_id")],
}

# Typed shape of each incoming change document.  Fields are in validation order.
DRAW_DOC = _struct(("item_stock_out_id", S), ("status", S), ("quantity", D), ("item_stock_in_id", S))

DOCUMENTS: dict[str, StructType] = {
    "supplier": _struct(
        ("supplier_name", S), ("supplier_address", S), ("contact_name", S), ("contact_no", S),
        ("contact_email", S),
    ),
    "item": _struct(
        ("item_name", S), ("item_measurement", D), ("item_measurement_type", S), ("item_type", S),
        ("item_description", S),
    ),
    "user": _struct(
        ("first_name", S), ("middle_name", S), ("last_name", S), ("role", S), ("email", S),
        ("mobile_no", S),
    ),
    "purchase_order": _struct(
        ("supplier_id", S), ("status", S), ("overall_purchase_cost", D), ("order_date", S),
        ("purchase_order_details", ArrayType(_struct(
            ("purchase_order_details_id", S), ("quantity", D), ("cost", D), ("inventory_id", S),
        ))),
    ),
    "batch_order": _struct(
        ("inventory_id", S), ("status", S), ("overall_batch_cost", D), ("planned_date", S),
        ("actual_date", S), ("actual_estimated_cost_per_bottle", D),
        ("actual_production_quantity", D),
        ("batch_order_details", ArrayType(_struct(
            ("batch_order_details_id", S), ("quantity", D), ("inventory_id", S),
            ("items_stock_out", ArrayType(DRAW_DOC)),
        ))),
        ("planned_production_quantity", D), ("planned_estimated_cost_per_bottle", D),
        ("processing_start_date", S), ("processing_end_date", S),
    ),
    "sale": _struct(
        ("seller_name", S), ("status", S), ("sales_type", S), ("overall_sales_cost", D),
        ("overall_sales_amount", D), ("total_profit", D), ("sales_date", S),
        ("sales_details", ArrayType(_struct(
            ("sales_details_id", S), ("quantity", D), ("inventory_id", S), ("amount", D),
            ("items_stock_out", ArrayType(DRAW_DOC)),
        ))),
        ("notes", S),
    ),
}

BOOL = BooleanType()
