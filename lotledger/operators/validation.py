"""Input rules for change documents, applied to whole tables of changes.

Every validator adds ``errors`` (array of {path, rule}, in field order; [] when valid) and
``valid`` to a frame of parsed changes (see :func:`lotledger.sources.changes.parse_documents`),
whose typed document is the struct column ``doc``.  Valid and rejected rows partition the
input: nothing is dropped.  Nested lines and draws are checked with ``transform`` inside
the row, so one bad line or draw rejects its whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_iso_instant
from ..functions.cache import per_context
from ..schema import (
    BATCH_STATUSES, DRAW_STATUSES, ITEM_TYPES, PURCHASE_STATUSES, ROLES, SALE_STATUSES, SALES_CHANNELS, UNITS,
)

# Mobile numbers: 09 or +639, then exactly nine digits and nothing else (\z also refuses a trailing newline).
MOBILE = r"^(?:09|\+639)[0-9]{9}\z"
# Email: local part of letters, digits and . _ % + -, then two or more dot-separated labels.
EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+\z"
# Person names: ASCII letters and spaces only.
LETTERS_AND_SPACES = r"^[A-Za-z ]*\z"

ERROR_TYPE = "array<struct<path:string,rule:string>>"


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def error(path, rule: str, ok: Column) -> Column:
    """An error struct when ``ok`` is false or null, else null."""
    p = F.lit(path) if isinstance(path, str) else path
    return F.when(~_ok(ok), F.struct(p.alias("path"), F.lit(rule).alias("rule")))


def is_text(c: Column) -> Column:
    """A string of at least one character whose first character is not a space."""
    return c.isNotNull() & (F.length(c) >= 1) & ~c.startswith(" ")


def no_leading_space(c: Column) -> Column:
    return c.isNull() | ~c.startswith(" ")


def is_mobile(c: Column) -> Column:
    return c.isNotNull() & c.rlike(MOBILE)


def is_email(c: Column) -> Column:
    return c.isNotNull() & c.rlike(EMAIL)


def at_least_one(c: Column) -> Column:
    """A number >= 1 (inclusive) that is not NaN; Spark orders NaN above every number."""
    return c.isNotNull() & ~F.isnan(c) & (c >= 1)


def optional(c: Column, check: Column) -> Column:
    return c.isNull() | check


def one_of(c: Column, values: list[str]) -> Column:
    return c.isin(values)


def is_iso_date(c: Column) -> Column:
    return parse_iso_instant(c).isNotNull()


def _collect(parts: list[Column]) -> Column:
    return F.array_compact(F.array(*parts)).cast(ERROR_TYPE)


def _finish(df: DataFrame, field_errors: Column) -> DataFrame:
    unparsed = F.array(F.struct(F.lit("").alias("path"), F.lit("unparseable").alias("rule"))).cast(ERROR_TYPE)
    missing = F.array(F.struct(F.lit("").alias("path"), F.lit("required").alias("rule"))).cast(ERROR_TYPE)
    errors = (
        F.when(~F.col("parsed"), unparsed)
        .when(F.col("doc").isNull(), missing)
        .otherwise(field_errors)
    )
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def supplier_errors(d: Column) -> Column:
    return _collect([
        error("supplier_name", "text", is_text(d["supplier_name"])),
        error("supplier_address", "leading_space", no_leading_space(d["supplier_address"])),
        error("contact_name", "text", is_text(d["contact_name"])),
        error("contact_no", "mobile", is_mobile(d["contact_no"])),
        error("contact_email", "email", optional(d["contact_email"], is_email(d["contact_email"]))),
    ])


def validate_suppliers(parsed: DataFrame) -> DataFrame:
    return _finish(parsed, supplier_errors(F.col("doc")))


def item_errors(d: Column) -> Column:
    return _collect([
        error("item_name", "text", is_text(d["item_name"])),
        error("item_measurement", "min", at_least_one(d["item_measurement"])),
        error("item_measurement_type", "enum", one_of(d["item_measurement_type"], UNITS)),
        error("item_type", "enum", optional(d["item_type"], one_of(d["item_type"], ITEM_TYPES))),
        error("item_description", "leading_space", no_leading_space(d["item_description"])),
    ])


def validate_items(parsed: DataFrame) -> DataFrame:
    return _finish(parsed, item_errors(F.col("doc")))


def _name(c: Column) -> Column:
    return is_text(c) & c.rlike(LETTERS_AND_SPACES)


def user_errors(d: Column) -> Column:
    middle = d["middle_name"]
    return _collect([
        error("first_name", "name", _name(d["first_name"])),
        error("middle_name", "name", middle.isNull() | (middle == "") | _name(middle)),
        error("last_name", "name", _name(d["last_name"])),
        error("role", "enum", one_of(d["role"], ROLES)),
        error("email", "email", is_email(d["email"])),
        error("mobile_no", "mobile", is_mobile(d["mobile_no"])),
    ])


def validate_users(parsed: DataFrame) -> DataFrame:
    return _finish(parsed, user_errors(F.col("doc")))


def _indexed(prefix, i: Column, field: str) -> Column:
    """``prefix.i.field``; ``prefix`` is text or a Column."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(p, F.lit("."), i.cast("string"), F.lit("." + field))


def _list_errors(lst: Column, name: str, element_errors) -> Column:
    """Errors of every element of a required list, flattened; a missing list is one error."""
    per = F.transform(F.coalesce(lst, F.array()), lambda x, i: element_errors(x, i, name))
    return F.concat(
        _collect([error(name, "list", lst.isNotNull())]),
        F.flatten(per).cast(ERROR_TYPE),
    )


def _draw_errors(x: Column, i: Column, prefix: str) -> Column:
    return _collect([
        error(_indexed(prefix, i, "status"), "enum", optional(x["status"], one_of(x["status"], DRAW_STATUSES))),
        error(_indexed(prefix, i, "quantity"), "min", at_least_one(x["quantity"])),
        error(_indexed(prefix, i, "item_stock_in_id"), "text", is_text(x["item_stock_in_id"])),
    ])


def _line_draws(x: Column, i: Column, prefix: str) -> Column:
    """Errors of a line's required draw list, with paths like ``sales_details.0.items_stock_out.1.quantity``."""
    name = F.concat(F.lit(prefix + "."), i.cast("string"), F.lit(".items_stock_out"))
    lst = x["items_stock_out"]
    per = F.transform(F.coalesce(lst, F.array()), lambda d, j: _draw_errors(d, j, name))
    return F.concat(_collect([error(name, "list", lst.isNotNull())]), F.flatten(per).cast(ERROR_TYPE))


def purchase_errors(d: Column) -> Column:
    def line(x, i, prefix):
        return _collect([
            error(_indexed(prefix, i, "purchase_order_details_id"), "text",
                  optional(x["purchase_order_details_id"], is_text(x["purchase_order_details_id"]))),
            error(_indexed(prefix, i, "quantity"), "min", at_least_one(x["quantity"])),
            error(_indexed(prefix, i, "cost"), "min", at_least_one(x["cost"])),
            error(_indexed(prefix, i, "inventory_id"), "text", is_text(x["inventory_id"])),
        ])

    return F.concat(
        _collect([
            error("supplier_id", "text", is_text(d["supplier_id"])),
            error("status", "enum", optional(d["status"], one_of(d["status"], PURCHASE_STATUSES))),
            error("overall_purchase_cost", "min", at_least_one(d["overall_purchase_cost"])),
            error("order_date", "date", optional(d["order_date"], is_iso_date(d["order_date"]))),
        ]),
        _list_errors(d["purchase_order_details"], "purchase_order_details", line),
    )


def validate_purchase_orders(parsed: DataFrame) -> DataFrame:
    return _finish(parsed, purchase_errors(F.col("doc")))


def batch_errors(d: Column) -> Column:
    def line(x, i, prefix):
        return F.concat(
            _collect([
                error(_indexed(prefix, i, "batch_order_details_id"), "text",
                      optional(x["batch_order_details_id"], is_text(x["batch_order_details_id"]))),
                error(_indexed(prefix, i, "quantity"), "min", at_least_one(x["quantity"])),
                error(_indexed(prefix, i, "inventory_id"), "text", is_text(x["inventory_id"])),
            ]),
            _line_draws(x, i, prefix),
        )

    return F.concat(
        _collect([
            error("inventory_id", "text", is_text(d["inventory_id"])),
            error("status", "enum", optional(d["status"], one_of(d["status"], BATCH_STATUSES))),
            error("overall_batch_cost", "min", at_least_one(d["overall_batch_cost"])),
            error("planned_date", "date", is_iso_date(d["planned_date"])),
            error("actual_date", "date", optional(d["actual_date"], is_iso_date(d["actual_date"]))),
            error("actual_estimated_cost_per_bottle", "min",
                  optional(d["actual_estimated_cost_per_bottle"], at_least_one(d["actual_estimated_cost_per_bottle"]))),
            error("actual_production_quantity", "min",
                  optional(d["actual_production_quantity"], at_least_one(d["actual_production_quantity"]))),
        ]),
        _list_errors(d["batch_order_details"], "batch_order_details", line),
        _collect([
            error("planned_production_quantity", "min", at_least_one(d["planned_production_quantity"])),
            error("planned_estimated_cost_per_bottle", "min", at_least_one(d["planned_estimated_cost_per_bottle"])),
            error("processing_start_date", "date",
                  optional(d["processing_start_date"], is_iso_date(d["processing_start_date"]))),
            error("processing_end_date", "date",
                  optional(d["processing_end_date"], is_iso_date(d["processing_end_date"]))),
        ]),
    )


def validate_batch_orders(parsed: DataFrame) -> DataFrame:
    return _finish(parsed, batch_errors(F.col("doc")))


def sale_errors(d: Column) -> Column:
    def line(x, i, prefix):
        return F.concat(
            _collect([
                error(_indexed(prefix, i, "sales_details_id"), "text",
                      optional(x["sales_details_id"], is_text(x["sales_details_id"]))),
                error(_indexed(prefix, i, "quantity"), "min", at_least_one(x["quantity"])),
                error(_indexed(prefix, i, "inventory_id"), "text", is_text(x["inventory_id"])),
                error(_indexed(prefix, i, "amount"), "min", at_least_one(x["amount"])),
            ]),
            _line_draws(x, i, prefix),
        )

    return F.concat(
        _collect([
            error("seller_name", "text", is_text(d["seller_name"])),
            error("status", "enum", optional(d["status"], one_of(d["status"], SALE_STATUSES))),
            error("sales_type", "enum", one_of(d["sales_type"], SALES_CHANNELS)),
            error("overall_sales_cost", "min", at_least_one(d["overall_sales_cost"])),
            error("overall_sales_amount", "min", at_least_one(d["overall_sales_amount"])),
            error("total_profit", "min", at_least_one(d["total_profit"])),
            error("sales_date", "date", is_iso_date(d["sales_date"])),
        ]),
        _list_errors(d["sales_details"], "sales_details", line),
        _collect([error("notes", "leading_space", no_leading_space(d["notes"]))]),
    )


def validate_sales(parsed: DataFrame) -> DataFrame:
    return _finish(parsed, sale_errors(F.col("doc")))


VALIDATORS = {
    "supplier": validate_suppliers,
    "item": validate_items,
    "user": validate_users,
    "purchase_order": validate_purchase_orders,
    "batch_order": validate_batch_orders,
    "sale": validate_sales,
}

ERRORS = {
    "supplier": supplier_errors,
    "item": item_errors,
    "user": user_errors,
    "purchase_order": purchase_errors,
    "batch_order": batch_errors,
    "sale": sale_errors,
}


def _all_errors() -> Column:
    field_errors = F.lit(None).cast(ERROR_TYPE)
    doc = F.lit(None)
    for entity, fn in reversed(list(ERRORS.items())):
        field_errors = F.when(F.col("entity") == entity, fn(F.col(f"doc_{entity}"))).otherwise(field_errors)
        doc = F.when(F.col("entity") == entity, F.col(f"doc_{entity}").isNotNull()).otherwise(doc)
    # An entity without a document shape (or a document that is JSON null) has nothing to validate.
    unparsed = F.array(F.struct(F.lit("").alias("path"), F.lit("unparseable").alias("rule"))).cast(ERROR_TYPE)
    missing = F.array(F.struct(F.lit("").alias("path"), F.lit("required").alias("rule"))).cast(ERROR_TYPE)
    return (
        F.when(~F.col("parsed"), unparsed)
        .when(~F.coalesce(doc, F.lit(False)), missing)
        .otherwise(F.coalesce(field_errors, F.array().cast(ERROR_TYPE)))
    )


_errors_column = per_context(_all_errors)


def validate_all(documents: DataFrame) -> DataFrame:
    """Errors and validity for changes of every entity at once (typed columns ``doc_<entity>``)."""
    return documents.withColumn("errors", _errors_column()).withColumn("valid", F.size("errors") == 0)
