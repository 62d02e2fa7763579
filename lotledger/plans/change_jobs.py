"""Jobs that write: inserts, patches, postings, deletes, audit and publishing of table versions.

Each job admits the change requests stored at ``location`` (see :mod:`lotledger.plans.admission`),
computes its new rows as a pure DataFrame step, materialises them once in the shared
checkpoint folder (so what is written and what is returned are the same rows, and a lost
executor does not recompute a different numbering), publishes the next version of the
tables it touches, and returns the rows.  Each job builds on the version its last run
published, and a set of change requests that it applied before changes nothing.

Versions are published under :func:`lotledger.sources.versions.store_root` for the input
folder; the stored input tables themselves are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ts_literal
from ..operators import changes as ch
from ..operators.numbering import reliable_checkpoint
from ..operators.skew import rows_with_keys
from ..schema import DOCUMENTS, ENTITY_TABLES, KEYS, LEDGER_TABLES, TABLES
from ..sources.changes import sent
from ..sources.tables import Ledger, table_path
from ..sources.versions import VersionedStore, store_root
from .admission import ChangeSet
from .change_run import ChangeRun
from .edit_diffs import edited_values


# ---- inserts ---------------------------------------------------------------------------


def create_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Insert accepted new suppliers and publish the suppliers table's next version."""
    run = ChangeRun(spark, location, "create_suppliers")
    cs = ChangeSet(run.ledger, materialize=True)
    new = reliable_checkpoint(ch.insert_suppliers(cs.accepted("supplier", "post"), cs.t["suppliers"]))
    run.publish(appended={"suppliers": new})
    return new.select("change_id", *[f.name for f in TABLES["suppliers"].fields])


def create_items(spark: SparkSession, location: str) -> DataFrame:
    """Insert accepted new catalogue items and publish the items table's next version."""
    run = ChangeRun(spark, location, "create_items")
    cs = ChangeSet(run.ledger, materialize=True)
    new = reliable_checkpoint(ch.insert_items(cs.accepted("item", "post"), cs.t["catalog_items"]))
    run.publish(appended={"catalog_items": new})
    return new.select("change_id", *[f.name for f in TABLES["catalog_items"].fields])


def register_users(spark: SparkSession, location: str) -> DataFrame:
    """Register accepted new staff accounts and publish the users table's next version."""
    run = ChangeRun(spark, location, "register_users")
    cs = ChangeSet(run.ledger, materialize=True)
    new = reliable_checkpoint(ch.insert_users(cs.accepted("user", "post")))
    run.publish(appended={"staff_users": new})
    return new.select("change_id", "user_id", "first_name", "middle_name", "last_name", "full_name", "role",
                      "email", "mobile_no", "created_at")


def _line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("change_id").agg(F.count(F.lit(1)).cast("int").alias("line_count"))


def create_purchase_orders(spark: SparkSession, location: str) -> DataFrame:
    """Create accepted purchase orders with their lines; publish both tables together. No lot is posted."""
    run = ChangeRun(spark, location, "create_purchase_orders")
    cs = ChangeSet(run.ledger, materialize=True)
    heads, lines = ch.insert_purchase_orders(cs.accepted("purchase_order", "post"), cs.t["purchase_orders"],
                                             cs.t["purchase_lines"])
    heads, lines = reliable_checkpoint(heads), reliable_checkpoint(lines)
    run.publish(appended={
        "purchase_orders": heads,
        "purchase_lines": lines,
    })
    out = heads.join(_line_counts(lines), "change_id", "left")
    return out.select("change_id", "purchase_order_id", "id_seq", "supplier_id", "status", "order_by_user_id",
                      "overall_purchase_cost", "order_date", "created_at",
                      F.coalesce("line_count", F.lit(0)).alias("line_count"))


def create_batch_orders(spark: SparkSession, location: str) -> DataFrame:
    """Create accepted batches with input lines and draws; publish the three tables together."""
    run = ChangeRun(spark, location, "create_batch_orders")
    cs = ChangeSet(run.ledger, materialize=True)
    heads, lines, raw = ch.insert_batch_orders(cs.accepted("batch_order", "post"), cs.t["batch_orders"],
                                               cs.t["batch_lines"])
    draws = ch.number_draws(raw, cs.t["stock_draws"])
    heads, lines, draws = reliable_checkpoint(heads), reliable_checkpoint(lines), reliable_checkpoint(draws)
    run.publish(appended={
        "batch_orders": heads,
        "batch_lines": lines,
        "stock_draws": draws,
    })
    out = heads.join(_line_counts(lines), "change_id", "left").join(
        ch.document_counts(heads, draws, "batch_order_id"), "change_id")
    return out.select("change_id", "batch_order_id", "id_seq", "inventory_id", "status", "order_by_user_id",
                      "created_at", F.coalesce("line_count", F.lit(0)).alias("line_count"), "draw_count",
                      "drawn_quantity")


def create_sales(spark: SparkSession, location: str) -> DataFrame:
    """Create accepted sales with lines and draws, totals stored as sent; publish the three tables together."""
    run = ChangeRun(spark, location, "create_sales")
    cs = ChangeSet(run.ledger, materialize=True)
    heads, lines, raw = ch.insert_sales(cs.accepted("sale", "post"), cs.t["sale_orders"], cs.t["sale_details"])
    draws = ch.number_draws(raw, cs.t["stock_draws"])
    heads, lines, draws = reliable_checkpoint(heads), reliable_checkpoint(lines), reliable_checkpoint(draws)
    run.publish(appended={
        "sale_orders": heads,
        "sale_details": lines,
        "stock_draws": draws,
    })
    out = heads.join(_line_counts(lines), "change_id", "left").join(
        ch.document_counts(heads, draws, "sales_id"), "change_id")
    return out.select("change_id", "sales_id", "id_seq", "seller_name", "sales_type", "status",
                      "overall_sales_amount", "total_profit", "created_by_user_id",
                      F.coalesce("line_count", F.lit(0)).alias("line_count"), "draw_count", "drawn_quantity")


LINE_TABLES = {"batch_order": "batch_lines", "sale": "sale_details"}
LINE_LISTS = {"batch_order": ("batch_order_details", "batch_order_details_id"),
              "sale": ("sales_details", "sales_details_id")}


def posted_draws(cs: ChangeSet) -> DataFrame:
    """Unnumbered draw rows named in accepted batch and sale posts (line ids as the creates make them)."""
    parts = []
    for entity, (lines_field, line_col) in LINE_LISTS.items():
        acc = cs.accepted(entity, "post").withColumn("_header_id", F.lit(None).cast("string"))
        sent = ch._lines(acc, lines_field).withColumn(
            "_line_id", ch.new_key(LINE_TABLES[entity], "change_id", "position"))
        parts.append(ch.draw_rows(ch._draws(sent), line_col))
    return parts[0].unionByName(parts[1])


def post_draws(spark: SparkSession, location: str) -> DataFrame:
    """Append the draws named in accepted batch and sale documents, with no balance check."""
    run = ChangeRun(spark, location, "post_draws")
    cs = ChangeSet(run.ledger, materialize=True)
    rows = reliable_checkpoint(ch.number_draws(posted_draws(cs), cs.t["stock_draws"]))
    run.publish(appended={"stock_draws": rows})
    return rows.select(
        "change_id", F.col("position").cast("int").alias("line_position"),
        F.col("draw_position").cast("int").alias("draw_position"), "item_stock_in_id", "quantity", "status",
        "created_at",
    )


# ---- master-row patches ------------------------------------------------------------------

MASTER_FIELDS = {
    "supplier": ["supplier_name", "supplier_address", "contact_name", "contact_no", "contact_email"],
    "item": ["item_name", "item_description", "item_type", "item_measurement", "item_measurement_type"],
}


def patched_masters(cs: ChangeSet) -> dict[str, DataFrame]:
    """Final state of every supplier and item touched by accepted patches (with a ``patches`` count)."""
    out = {}
    for entity, fields in MASTER_FIELDS.items():
        table = ENTITY_TABLES[entity]
        out[table] = ch.patch_master_rows(cs.t[table], table, cs.accepted(entity, "patch"), fields)
    return out


def update_master_rows(spark: SparkSession, location: str) -> DataFrame:
    """Apply accepted supplier and item patches; publish both tables; report the final patched items."""
    run = ChangeRun(spark, location, "update_master_rows")
    cs = ChangeSet(run.ledger, materialize=True)
    patched = {k: reliable_checkpoint(v) for k, v in patched_masters(cs).items()}
    run.publish({name: ch.replace_rows(cs.t[name], name, rows) for name, rows in patched.items() if not rows.isEmpty()})
    return patched["catalog_items"].select("inventory_id", "item_name", "item_description", "item_type",
                                           "item_measurement", "item_measurement_type", "updated_at", "patches")


# ---- postings -----------------------------------------------------------------------------


def _first_completion(cs: ChangeSet, entity: str) -> DataFrame:
    """Per document, the earliest accepted patch that the status rules allow and that completes it."""
    tr = cs.transitions().where(
        (F.col("entity") == entity) & F.col("allowed") & (F.col("to_status") == "completed"))
    acc = cs.outcomes().where(F.col("outcome") == "accepted").select("change_id")
    tr = tr.join(acc, "change_id", "left_semi")
    first = tr.groupBy("target_id").agg(F.min(F.struct("ts", "change_id")).alias("_f")).select(
        "target_id", F.col("_f.change_id").alias("change_id"))
    return cs.parsed(entity).join(first, ["change_id", "target_id"])


def receipts(cs: ChangeSet) -> DataFrame:
    """Lots owed by purchase orders edited to completed: one per line after the edit without a lot."""
    first = _first_completion(cs, "purchase_order")
    stored_lines = cs.t["purchase_lines"]
    with_list = first.where(F.col("doc.purchase_order_details").isNotNull())
    ids = F.col("doc.purchase_order_details.purchase_order_details_id")
    sent = with_list.select("change_id", "ts", "target_id", F.posexplode(F.transform(
        "doc.purchase_order_details",
        lambda x, i: F.struct(x.alias("line"), (F.array_position(ids, x["purchase_order_details_id"]) == i + 1)
                              .alias("first_use")))).alias("position", "s"))
    known = stored_lines.select(F.col("purchase_order_id").alias("target_id"),
                                F.col("purchase_order_details_id").alias("_sid")).distinct().withColumn("_known", F.lit(True))
    sent = sent.withColumn("_sid", F.col("s.line.purchase_order_details_id")).join(known, ["target_id", "_sid"], "left")
    is_update = F.coalesce("_known", F.lit(False)) & F.coalesce("s.first_use", F.lit(False))
    sent_lines = sent.select(
        "change_id", "ts", F.col("position").cast("int").alias("position"),
        F.when(is_update, F.col("s.line.purchase_order_details_id"))
        .otherwise(ch.new_key("purchase_lines", "change_id", "position")).alias("purchase_order_details_id"),
        F.col("s.line.inventory_id").alias("inventory_id"), F.col("s.line.quantity").alias("quantity"),
        F.col("s.line.cost").alias("cost"),
    )
    unsent = first.where(F.col("doc.purchase_order_details").isNull()).select("change_id", "ts", "target_id")
    by_order = Window.partitionBy("purchase_order_id").orderBy("id_seq", "purchase_order_details_id")
    ranked = stored_lines.select("purchase_order_id", "purchase_order_details_id", "inventory_id", "quantity", "cost",
                                 (F.row_number().over(by_order) - 1).cast("int").alias("position"))
    kept_lines = unsent.join(ranked, unsent["target_id"] == ranked["purchase_order_id"]).select(
        "change_id", "ts", "position", "purchase_order_details_id", "inventory_id", "quantity", "cost")
    lines = sent_lines.unionByName(kept_lines)
    posted = cs.t["stock_lots"].where(F.col("purchase_order_details_id").isNotNull()).select(
        "purchase_order_details_id").distinct()
    return lines.join(posted, "purchase_order_details_id", "left_anti").withColumn("created_at", F.col("ts"))


def _lots_from(rows: DataFrame, lots: DataFrame, origin_cols: dict[str, str]) -> DataFrame:
    """stock_lots rows for new receipts or production (``rows`` carries change_id, position and values)."""
    base = rows.select(
        "change_id", "position", "ts",
        ch.new_key("stock_lots", "change_id", "position").alias("item_stock_in_id"),
        "quantity", "cost", "inventory_id", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        *[F.col(src).alias(dst) for dst, src in origin_cols.items()],
    )
    for col in ("purchase_order_details_id", "batch_order_id"):
        if col not in origin_cols:
            base = base.withColumn(col, F.lit(None).cast("string"))
    numbered = ch.continue_numbers(base, lots, ["ts", "change_id", "position"])
    return ch._conform(numbered, "stock_lots", ["change_id", "position"])


def post_purchase_receipts(spark: SparkSession, location: str) -> DataFrame:
    """Lots for purchase orders edited to completed; appended to stock_lots, each line once."""
    run = ChangeRun(spark, location, "post_purchase_receipts")
    cs = ChangeSet(run.ledger, materialize=True)
    rows = reliable_checkpoint(receipts(cs))
    lots = _lots_from(rows, cs.t["stock_lots"], {"purchase_order_details_id": "purchase_order_details_id"})
    run.publish(appended={"stock_lots": lots})
    return rows.select("change_id", "position", "purchase_order_details_id", "inventory_id", "quantity", "cost",
                       "created_at")


def production(cs: ChangeSet) -> DataFrame:
    """Product lots owed by batches edited to completed that have no lot yet."""
    first = _first_completion(cs, "batch_order")
    stored = cs.t["batch_orders"].select(
        F.col("batch_order_id").alias("target_id"), F.col("inventory_id").alias("_inv"),
        F.col("actual_production_quantity").alias("_apq"), F.col("actual_estimated_cost_per_bottle").alias("_aec"))
    posted = cs.t["stock_lots"].where(F.col("batch_order_id").isNotNull()).select(
        F.col("batch_order_id").alias("target_id")).distinct()
    j = first.join(stored, "target_id").join(posted, "target_id", "left_anti")

    def after(field, old):
        return F.when(F.array_contains("sent_fields", field), F.col(f"doc.{field}")).otherwise(F.col(old))

    return j.select(
        "change_id", "ts", F.lit(0).alias("position"), F.col("target_id").alias("batch_order_id"),
        F.coalesce(F.col("doc.inventory_id"), F.col("_inv")).alias("inventory_id"),
        after("actual_production_quantity", "_apq").alias("quantity"),
        after("actual_estimated_cost_per_bottle", "_aec").alias("cost"),
        F.col("ts").alias("created_at"),
    )


def post_production(spark: SparkSession, location: str) -> DataFrame:
    """Product lots for batches edited to completed; appended to stock_lots, each batch once."""
    run = ChangeRun(spark, location, "post_production")
    cs = ChangeSet(run.ledger, materialize=True)
    rows = reliable_checkpoint(production(cs))
    lots = _lots_from(rows, cs.t["stock_lots"], {"batch_order_id": "batch_order_id"})
    run.publish(appended={"stock_lots": lots})
    return rows.select("change_id", "batch_order_id", "inventory_id", "quantity", "cost", "created_at")


# ---- deletes ------------------------------------------------------------------------------


def missing_lots(t: Ledger) -> DataFrame:
    """Lots that completed purchase orders and batches never got: source_kind, source_id, inventory_id, quantity, cost, posted.

    ``posted`` is false for a batch without its actual figures, which can get no lot yet.
    """
    lots = t["stock_lots"]
    lines = t["purchase_lines"].join(t["purchase_orders"].where("status = 'completed'").select("purchase_order_id"), "purchase_order_id", "left_semi")
    received = lots.where("purchase_order_details_id IS NOT NULL").select("purchase_order_details_id")
    produced = lots.where("batch_order_id IS NOT NULL").select("batch_order_id")
    lines = lines.join(received, "purchase_order_details_id", "left_anti")
    batches = t["batch_orders"].where("status = 'completed'").join(produced, "batch_order_id", "left_anti")
    known = F.col("actual_production_quantity").isNotNull() & F.col("actual_estimated_cost_per_bottle").isNotNull()
    return lines.select(F.lit("purchase").alias("source_kind"), F.col("purchase_order_details_id").alias("source_id"), "inventory_id",
                        "quantity", "cost", F.lit(True).alias("posted")).unionByName(batches.select(
        F.lit("batch").alias("source_kind"), F.col("batch_order_id").alias("source_id"), "inventory_id",
        F.col("actual_production_quantity").alias("quantity"), F.col("actual_estimated_cost_per_bottle").alias("cost"), known.alias("posted")))


#: Publishing tag of a backfill of the stored tables, which happens once.
BACKFILL = "backfill"


def backfill_missing_lots(spark: SparkSession, location: str, posted_at=None) -> DataFrame:
    """Post the lots that stored completed orders and batches never got, and return them.

    The new lots are published as the next version of ``stock_lots``, once however often the job
    runs over the same stored tables.  A lot's key comes from its source, so no source gets two.
    ``posted_at`` dates the lots; by default, they carry the latest time of the stored lots.
    """
    t = Ledger(spark, location)
    missing = reliable_checkpoint(missing_lots(t))
    store = VersionedStore(spark, store_root(spark, location, "backfill_missing_lots"))
    if not store.tagged(BACKFILL):
        at = ts_literal(posted_at) if posted_at else t["stock_lots"].agg(F.max("created_at")).scalar()
        origin = lambda kind: F.when(F.col("source_kind") == kind, F.col("source_id"))
        rows = missing.where("posted").select(
            ch.new_key("stock_lots", "source_kind", "source_id").alias("item_stock_in_id"), "quantity", "cost", "inventory_id",
            origin("purchase").alias("purchase_order_details_id"), origin("batch").alias("batch_order_id"), at.alias("created_at"), at.alias("updated_at"))
        lots = ch.continue_numbers(rows, t["stock_lots"], ["item_stock_in_id"]).select(*TABLES["stock_lots"].names)
        store.publish({}, {"stock_lots": lots}, {name: table_path(location, name) for name in LEDGER_TABLES}, BACKFILL)
    return missing


def delete_roots(cs: ChangeSet) -> dict[str, DataFrame]:
    acc = cs.outcomes().where((F.col("outcome") == "accepted") & (F.col("op") == "delete"))
    roots = {}
    for entity in ("supplier", "item", "purchase_order", "batch_order", "sale"):
        roots[ENTITY_TABLES[entity]] = acc.where(F.col("entity") == entity).select(F.col("target_id").alias("key"))
    return roots


def cascade_delete(spark: SparkSession, location: str) -> DataFrame:
    """Rows removed by accepted deletes and all their dependants; next versions of touched tables."""
    run = ChangeRun(spark, location, "cascade_delete")
    cs = ChangeSet(run.ledger, materialize=True)
    tables = {n: run.ledger[n] for n in LEDGER_TABLES}
    removed = ch.cascade_keys(tables, delete_roots(cs), keep=reliable_checkpoint)
    listed = [keys.select(F.lit(name).alias("table"), "key") for name, keys in removed.items()]
    out = listed[0]
    for p in listed[1:]:
        out = out.unionByName(p)
    out = reliable_checkpoint(out)
    touched = [r["table"] for r in out.select("table").distinct().collect()]
    run.publish({name: ch.remove_keys(tables[name], name, out.where(F.col("table") == name).select("key")) for name in touched})
    return out


# ---- audit ----------------------------------------------------------------------------------

AUDIT_ENTRY = "array<struct<key:string,currentValue:string,previousValue:string>>"


def audit_entries(cs: ChangeSet, judged: DataFrame | None = None) -> DataFrame:
    """One audit row per change by a known actor: outcome, error text, field diff and target.

    ``judged`` gives the status-rule verdicts when edits were judged in rounds; by default
    each edit is judged against the stored row.
    """
    outcomes = cs.outcomes()
    known = cs.t["staff_users"].select(F.col("user_id").alias("actor_user_id")).distinct()
    rows = outcomes.join(F.broadcast(known), "actor_user_id", "left_semi")
    verdicts = judged if judged is not None else cs.transitions()
    guard = verdicts.select("change_id", F.col("allowed").alias("_allowed"), F.col("reason").alias("_reason"))
    rows = rows.join(guard, "change_id", "left")
    ok = (F.col("outcome") == "accepted") & F.coalesce(F.col("_allowed"), F.lit(True))
    error = F.when(~ok, F.when(F.col("outcome") != "accepted", F.col("outcome")).otherwise(F.col("_reason")))
    diffs = _audit_diffs(cs)
    rows = rows.join(diffs, "change_id", "left")
    created = F.coalesce(*[F.when((F.col("op") == "post") & (F.col("entity") == entity), ch.new_key(table, "change_id"))
                           for entity, table in ENTITY_TABLES.items()])
    target = F.when(ok, F.coalesce(created, F.col("target_id")))
    return rows.select(
        "change_id", F.col("actor_user_id").alias("user_id"), F.col("op").alias("action_type"),
        F.when(ok, "success").otherwise("failed").alias("action_status"), F.col("ts").alias("timestamp"),
        error.alias("error"),
        F.coalesce(F.when(ok, F.col("_fields")), F.array().cast(AUDIT_ENTRY)).alias("updated_fields"),
        target.alias("target_id"),
    )


def _audit_diffs(cs: ChangeSet) -> DataFrame:
    """change_id, _fields: the field entries of each change that writes something.

    Creates list every sent field, patches the values that differ from the stored document, down
    to single lines and draws, and deletes the stored row's values.
    """
    entry = lambda key, current, previous: F.struct(key.alias("key"), current.alias("currentValue"), previous.alias("previousValue"))
    none = F.lit(None).cast("string")
    parts = []
    for entity, table in ENTITY_TABLES.items():
        rows = cs.parsed(entity)
        variant = F.try_parse_json("document")
        sent_entries = F.array_compact(F.array(*[
            F.when(sent(f), entry(F.lit(f), F.to_json(F.variant_get(variant, f"$.{f}", "variant")), none)) for f in DOCUMENTS[entity].names]))
        parts.append(rows.where("op = 'post'").select("change_id", sent_entries.cast(AUDIT_ENTRY).alias("_fields")))
        deletes = rows.where("op = 'delete'").select("change_id", F.col("target_id").alias(KEYS[table]))
        shown = [f for f in TABLES[table].names if f not in (KEYS[table], "id_seq", "created_at", "updated_at")]
        gone = rows_with_keys(cs.t[table], deletes.distinct(), KEYS[table])
        old = F.from_json(F.to_json(F.struct(*shown)), "map<string,string>")
        parts.append(deletes.join(gone.select(KEYS[table], old.alias("_old")), KEYS[table]).select(
            "change_id", F.transform(F.map_entries("_old"), lambda e: entry(e["key"], none, e["value"])).cast(AUDIT_ENTRY).alias("_fields")))
    # An entry list is no longer than its document.
    edits = edited_values(cs, ENTITY_TABLES).groupBy("change_id").agg(F.sort_array(F.collect_list(
        entry(F.col("path"), F.coalesce("current", "added"), F.col("previous")))).cast(AUDIT_ENTRY).alias("_fields"))
    out = edits
    for p in parts:
        out = out.unionByName(p)
    return out


def audit_tables(log: DataFrame) -> dict[str, DataFrame]:
    """New rows of the stored audit log, and of its links from successful changes to their rows."""
    log_id = ch.new_key("audit_log", "change_id").alias("activity_logs_id")
    return {
        "audit_log": log.select(log_id, "action_type", "action_status", F.to_json("updated_fields").alias("updated_fields"),
                                "timestamp", "error", "user_id", "change_id"),
        "audit_links": log.where(F.col("action_status") == "success").select(
            ch.new_key("audit_links", "change_id").alias("activity_logs_relations_id"), log_id, "user_id", "change_id",
            "target_id"),
    }


def audit_changes(spark: SparkSession, location: str) -> DataFrame:
    """Append one audit log entry per attempted change by a known actor, and links for successes."""
    run = ChangeRun(spark, location, "audit_changes")
    cs = ChangeSet(run.ledger, materialize=True)
    log = reliable_checkpoint(audit_entries(cs))
    run.publish(appended=audit_tables(log))
    return log


# ---- publishing ---------------------------------------------------------------------------


def publish_table_versions(spark: SparkSession, location: str) -> DataFrame:
    """Write every ledger table as the next complete version and report what readers now see."""
    t = Ledger(spark, location)
    store = VersionedStore(spark, store_root(spark, location, "publish_table_versions"))
    version = store.publish({name: t[name] for name in LEDGER_TABLES})
    return table_counts(store, version)


def table_counts(store: VersionedStore, version: int) -> DataFrame:
    """One row per ledger table of a published version: its version number and rows."""
    counts = [store.read(name, version).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), F.lit(version).cast("bigint").alias("version"), "rows") for name in LEDGER_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
