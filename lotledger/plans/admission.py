"""Admitting a set of change requests: parsing, checks, outcomes and the per-change views of edits.

The admission order is fixed: an actor who is not an admin is refused first, then an
unparseable document, then a document breaking its entity's rules, then an edit or delete
of a row that does not exist, then references to missing suppliers, items or lots, then a
supplier name that is already taken.  Anything else is accepted.  Status rules are judged
separately (:func:`guard_transitions`), against the stored row.

Every check is a join or a column expression over the whole change set; small dimension
tables (staff accounts, bounded to a few hundred rows by the data description) are
broadcast, everything else is shuffled on its key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_iso_instant, ts_literal
from ..operators import validation as v
from ..operators.numbering import number_rows, reliable_checkpoint
from ..operators.skew import split_join
from ..schema import DOCUMENTS, ENTITY_STATUSES, ENTITY_TABLES, KEYS, TABLES
from ..sources.changes import ENVELOPE, dedupe_change_requests as _dedupe
from ..sources.changes import distinct_changes, read_change_documents as _read_docs, sent, typed_documents
from ..sources.tables import Ledger

ADMIN_ROLES = ["admin", "superadmin"]
DOCUMENT_ENTITIES = ["purchase_order", "batch_order", "sale"]
OUTCOMES = ["forbidden", "unparseable", "invalid", "unknown_target", "missing_reference", "duplicate_value",
            "accepted"]
# Run time used by date repair when none is given: just after the change window closes.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def admins(users: DataFrame) -> DataFrame:
    return users.where(F.col("role").isin(ADMIN_ROLES)).select(F.col("user_id").alias("actor_user_id")).distinct()


class ChangeSet:
    """A change set read against a ledger, with each stage built once and reused.

    The parsed and validated documents are written once to the shared checkpoint folder;
    with ``materialize`` the outcomes are too.  The jobs that write tables use that, so every
    later step reads the same admitted rows and its plan stays small.
    """

    def __init__(self, t: Ledger, changes: DataFrame | None = None, materialize: bool = False):
        self.t = t
        self.changes = changes if changes is not None else t["change_requests"]
        self.materialize = materialize
        self._memo: dict[str, DataFrame] = {}

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            df = build()
            self._memo[name] = reliable_checkpoint(df) if self.materialize else df
        return self._memo[name]

    def documents(self) -> DataFrame:
        """Distinct changes with ``parsed``, ``sent_fields``, typed ``doc_<entity>``, errors and validity.

        Always materialised: every check reads a different subset of its columns, so column
        pruning would otherwise give each check its own copy of the parse and validation.
        """
        if "documents" not in self._memo:
            self._memo["documents"] = reliable_checkpoint(distinct_changes(
                v.validate_all(typed_documents(self.changes, distinct=False))))
        return self._memo["documents"]

    def parsed(self, entity: str) -> DataFrame:
        d = self.documents().where(F.col("entity") == entity)
        return d.select(*ENVELOPE, "document", "parsed", "sent_fields", F.col(f"doc_{entity}").alias("doc"),
                        "errors", "valid")

    def edits(self, entity: str, ops=("post", "patch")) -> DataFrame:
        """Distinct changes of ``entity`` with one of ``ops`` whose document parses as an object."""
        p = self.parsed(entity)
        return p.where(F.col("op").isin(list(ops)) & F.col("parsed") & F.col("doc").isNotNull())

    def validated(self, entity: str) -> DataFrame:
        return self.parsed(entity)

    # ---- individual checks -------------------------------------------------------------
    def actor_roles(self) -> DataFrame:
        """Every distinct non-account change with ``allowed``: its actor is a known admin."""
        rows = self.documents().where(F.col("entity") != "account").select(*ENVELOPE)
        ok = F.broadcast(admins(self.t["staff_users"]).withColumn("allowed", F.lit(True)))
        return rows.join(ok, "actor_user_id", "left").withColumn("allowed", F.coalesce("allowed", F.lit(False)))

    def foreign_keys(self) -> DataFrame:
        """Per parsed order document: references checked, references missing, refs_ok."""
        items = self.t["catalog_items"].select(F.col("inventory_id").alias("value")).distinct()
        lots = self.t["stock_lots"].select(F.col("item_stock_in_id").alias("value")).distinct()
        suppliers = self.t["suppliers"].select(F.col("supplier_id").alias("value")).distinct()
        refs = []
        po = self.edits("purchase_order")
        refs.append(po.select("change_id", F.lit("supplier").alias("parent"), F.col("doc.supplier_id").alias("value")))
        refs.append(po.select("change_id", F.lit("item").alias("parent"),
                              F.explode("doc.purchase_order_details.inventory_id").alias("value")))
        bo = self.edits("batch_order")
        refs.append(bo.select("change_id", F.lit("item").alias("parent"), F.col("doc.inventory_id").alias("value")))
        for frame, lines in ((bo, "batch_order_details"), (self.edits("sale"), "sales_details")):
            refs.append(frame.select("change_id", F.lit("item").alias("parent"),
                                     F.explode(f"doc.{lines}.inventory_id").alias("value")))
            refs.append(frame.select("change_id", F.lit("lot").alias("parent"),
                                     F.explode(F.flatten(F.col(f"doc.{lines}.items_stock_out"))).alias("d"))
                        .select("change_id", "parent", F.col("d.item_stock_in_id").alias("value")))
        r = _union(refs).where(F.col("value").isNotNull())
        found = _union([
            suppliers.withColumn("parent", F.lit("supplier")), items.withColumn("parent", F.lit("item")),
            lots.withColumn("parent", F.lit("lot")),
        ]).withColumn("found", F.lit(True))
        per = r.join(found, ["parent", "value"], "left").groupBy("change_id").agg(
            F.count(F.lit(1)).cast("int").alias("checked"),
            F.sum(F.when(F.col("found").isNull(), 1).otherwise(0)).cast("int").alias("missing"),
        )
        rows = _union([self.edits(e).select("change_id") for e in DOCUMENT_ENTITIES])
        out = rows.join(per, "change_id", "left").select(
            "change_id", F.coalesce("checked", F.lit(0)).alias("checked"), F.coalesce("missing", F.lit(0)).alias("missing")
        )
        return out.withColumn("refs_ok", F.col("missing") == 0)

    def unique_names(self) -> DataFrame:
        """Per supplier document naming a supplier: is the name taken by a stored row or an earlier change."""
        rows = self.edits("supplier").where(F.col("doc.supplier_name").isNotNull()).select(
            "change_id", "ts", "target_id", F.col("doc.supplier_name").alias("supplier_name")
        )
        # Suppliers are bounded to a few thousand rows by the data description: broadcast.
        stored = F.broadcast(self.t["suppliers"].select("supplier_name", F.col("supplier_id").alias("_sid")))
        by_stored = rows.join(stored, "supplier_name").where(
            F.col("target_id").isNull() | (F.col("_sid") != F.col("target_id"))
        ).select("change_id").distinct().withColumn("_stored", F.lit(True))
        first = rows.groupBy("supplier_name").agg(F.min(F.struct("ts", "change_id")).alias("_first"))
        # Many changes may claim one name: its claimants are joined to the first by broadcast.
        out = split_join(rows, first, "supplier_name").join(by_stored, "change_id", "left")
        earlier = F.struct("ts", "change_id") != F.col("_first")
        return out.select("change_id", "supplier_name",
                          (F.coalesce("_stored", F.lit(False)) | earlier).alias("taken"))

    def target_exists(self) -> DataFrame:
        """Per distinct edit or delete: whether its target is a stored row of its entity's table.

        The keys of all entity tables are matched in one join on (entity, key).
        """
        keys = _union([
            self.t[table].select(F.lit(entity).alias("entity"), F.col(KEYS[table]).alias("target_id"))
            for entity, table in ENTITY_TABLES.items()
        ]).distinct().withColumn("stored", F.lit(True))
        rows = self.documents().where(F.col("op").isin("patch", "delete") & F.col("entity").isin(list(ENTITY_TABLES)))
        return rows.select("change_id", "entity", "target_id").join(keys, ["entity", "target_id"], "left").select(
            "change_id", F.coalesce("stored", F.lit(False)).alias("target_stored"))

    # ---- the whole admission -----------------------------------------------------------
    def outcomes(self) -> DataFrame:
        """One row per distinct non-account change with the first failed check, or 'accepted'."""
        return self._keep("outcomes", self._outcomes)

    def _outcomes(self) -> DataFrame:
        base = self.actor_roles()
        parsed = self.documents().select("change_id", "parsed", F.col("document").isNull().alias("_no_doc"),
                                         "valid", "errors")
        j = (
            base.join(parsed, "change_id", "left")
            .join(self.target_exists(), "change_id", "left")
            .join(self.foreign_keys().select("change_id", "refs_ok"), "change_id", "left")
            .join(self.unique_names().select("change_id", "taken"), "change_id", "left")
        )
        writes = F.col("op").isin("post", "patch")
        edits_existing = F.col("op").isin("patch", "delete")
        outcome = (
            F.when(~F.col("allowed"), "forbidden")
            .when(~F.coalesce("parsed", F.lit(False)) | (writes & F.coalesce("_no_doc", F.lit(True))), "unparseable")
            .when(writes & ~F.coalesce("valid", F.lit(False)), "invalid")
            .when(edits_existing & ~F.coalesce("target_stored", F.lit(False)), "unknown_target")
            .when(writes & ~F.coalesce("refs_ok", F.lit(True)), "missing_reference")
            .when(writes & F.coalesce("taken", F.lit(False)), "duplicate_value")
            .otherwise("accepted")
        )
        return j.select(*ENVELOPE, outcome.alias("outcome"), "errors")

    def accepted(self, entity: str, op: str) -> DataFrame:
        """Accepted changes of one entity and operation, with their typed documents."""
        ok = self.outcomes().where((F.col("outcome") == "accepted") & (F.col("entity") == entity) & (F.col("op") == op))
        return self.parsed(entity).join(ok.select("change_id"), "change_id", "left_semi")

    # ---- edits judged against stored rows ----------------------------------------------
    def transitions(self) -> DataFrame:
        """Status rules for every parsed patch of a stored purchase, batch or sale."""
        parts = []
        for entity in DOCUMENT_ENTITIES:
            table = ENTITY_TABLES[entity]
            key = KEYS[table]
            cols = [F.col(key).alias("target_id"), F.col("status").alias("from_status")]
            if entity == "batch_order":
                cols += [F.col("actual_production_quantity").alias("_apq"),
                         F.col("actual_estimated_cost_per_bottle").alias("_aec")]
            stored = self.t[table].select(*cols)
            rows = self.edits(entity, ("patch",)).join(stored, "target_id")
            to_status = F.coalesce(F.col("doc.status"), F.col("from_status"))
            rows = rows.withColumn("to_status", to_status)
            if entity == "batch_order":
                apq = F.when(sent("actual_production_quantity"), F.col("doc.actual_production_quantity")).otherwise(F.col("_apq"))
                aec = F.when(sent("actual_estimated_cost_per_bottle"),
                             F.col("doc.actual_estimated_cost_per_bottle")).otherwise(F.col("_aec"))
                reason = (
                    F.when(F.col("from_status") == "completed", "locked")
                    .when((F.col("from_status") == "in_progress") & (F.col("to_status") == "pending"), "back_to_pending")
                    .when((F.col("to_status") == "completed") & (apq.isNull() | aec.isNull()), "missing_actuals")
                )
            else:
                reason = F.when(F.col("from_status") == "completed", "locked")
            parts.append(rows.select(
                "change_id", "ts", "target_id", F.lit(entity).alias("entity"), "from_status", "to_status",
                reason.isNull().alias("allowed"), reason.cast("string").alias("reason"),
            ))
        return _union(parts)


# ---- jobs of (spark, location) ----------------------------------------------------------


def _cs(spark: SparkSession, location: str) -> ChangeSet:
    return ChangeSet(Ledger(spark, location))


def read_change_documents(spark: SparkSession, location: str) -> DataFrame:
    docs = _read_docs(Ledger(spark, location)["change_requests"])
    return docs.select("change_id", "entity", "op", "parsed", "sent_fields")


def quarantined_documents(spark: SparkSession, location: str) -> DataFrame:
    """Changes whose document does not parse, kept aside with their raw text for rejection."""
    docs = _read_docs(Ledger(spark, location)["change_requests"])
    return docs.where(~F.col("parsed")).select(*ENVELOPE, "document")


def dedupe_change_requests(spark: SparkSession, location: str) -> DataFrame:
    return _dedupe(Ledger(spark, location)["change_requests"])


def check_strings(spark: SparkSession, location: str) -> DataFrame:
    rows = _cs(spark, location).edits("supplier")
    d = F.col("doc")
    return rows.select(
        "change_id",
        v._ok(v.is_text(d["supplier_name"])).alias("name_ok"),
        v._ok(v.is_mobile(d["contact_no"])).alias("mobile_ok"),
        v._ok(v.optional(d["contact_email"], v.is_email(d["contact_email"]))).alias("email_ok"),
    )


def check_numbers(spark: SparkSession, location: str) -> DataFrame:
    rows = _cs(spark, location).edits("purchase_order")
    lines = F.coalesce(F.col("doc.purchase_order_details"), F.array())
    bad = F.size(F.filter(lines, lambda x: ~v._ok(v.at_least_one(x["quantity"]) & v.at_least_one(x["cost"]))))
    return rows.select(
        "change_id", v._ok(v.at_least_one(F.col("doc.overall_purchase_cost"))).alias("cost_ok"),
        (bad == 0).alias("lines_ok"), bad.cast("int").alias("bad_lines"),
    )


def check_domains(spark: SparkSession, location: str) -> DataFrame:
    from ..schema import ITEM_TYPES, UNITS
    rows = _cs(spark, location).edits("item")
    d = F.col("doc")
    return rows.select(
        "change_id",
        v._ok(d["item_measurement_type"].isin(UNITS)).alias("unit_ok"),
        v._ok(d["item_type"].isNull() | d["item_type"].isin(ITEM_TYPES)).alias("type_ok"),
        (d["item_name"].isNotNull() & d["item_measurement"].isNotNull() & d["item_measurement_type"].isNotNull())
        .alias("required_ok"),
    )


def _validated(spark, location, entity, ops=("post", "patch")) -> DataFrame:
    cs = _cs(spark, location)
    rows = cs.validated(entity).where(F.col("op").isin(list(ops)))
    return rows.select("change_id", "valid", "errors")


def validate_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return _validated(spark, location, "supplier")


def validate_items(spark: SparkSession, location: str) -> DataFrame:
    return _validated(spark, location, "item")


def validate_users(spark: SparkSession, location: str) -> DataFrame:
    return _validated(spark, location, "user", ("post",))


def validate_purchase_orders(spark: SparkSession, location: str) -> DataFrame:
    return _validated(spark, location, "purchase_order")


def validate_batch_orders(spark: SparkSession, location: str) -> DataFrame:
    return _validated(spark, location, "batch_order")


def validate_sales(spark: SparkSession, location: str) -> DataFrame:
    return _validated(spark, location, "sale")


def check_actor_roles(spark: SparkSession, location: str) -> DataFrame:
    return _cs(spark, location).actor_roles().select("change_id", "actor_user_id", "allowed")


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    return _cs(spark, location).unique_names()


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    return _cs(spark, location).foreign_keys()


def validate_change_requests(spark: SparkSession, location: str) -> DataFrame:
    return _cs(spark, location).outcomes().select("change_id", "entity", "op", "outcome")


def change_activity_summary(spark: SparkSession, location: str) -> DataFrame:
    o = _cs(spark, location).outcomes()
    return o.groupBy("actor_user_id", "entity", "op").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("outcome") == "accepted", 1).otherwise(0)).cast("bigint").alias("accepted"),
    ).withColumn("rejected", F.col("attempts") - F.col("accepted"))


def guard_transitions(spark: SparkSession, location: str) -> DataFrame:
    return _cs(spark, location).transitions().select(
        "change_id", "entity", "from_status", "to_status", "allowed", "reason")


def stamp_batch_dates(spark: SparkSession, location: str) -> DataFrame:
    """Batch edits allowed by the status rules, with the dates the edit sets (sent values ignored)."""
    cs = _cs(spark, location)
    tr = cs.transitions().where((F.col("entity") == "batch_order") & F.col("allowed"))
    stored = cs.t["batch_orders"].select(F.col("batch_order_id").alias("target_id"), "actual_date",
                                         "processing_start_date")
    j = tr.join(stored, "target_id")
    return j.select(
        "change_id", F.col("target_id").alias("batch_order_id"),
        F.when(F.col("to_status") == "completed", F.col("ts")).otherwise(F.col("actual_date")).alias("actual_date"),
        F.when((F.col("from_status") == "pending") & (F.col("to_status") == "in_progress"), F.col("ts"))
        .otherwise(F.col("processing_start_date")).alias("processing_start_date"),
    )


def status_history(spark: SparkSession, location: str) -> DataFrame:
    """Status changes each document goes through across the change set, from its stored status.

    Patches are numbered per document in (ts, change_id) order by range slices, and each
    is paired with its predecessor by an equi-join on (document, number - 1), so a document
    edited very often is never handled by one task.
    """
    cs = _cs(spark, location)
    parts = []
    for entity in DOCUMENT_ENTITIES:
        table = ENTITY_TABLES[entity]
        stored = cs.t[table].select(F.col(KEYS[table]).alias("target_id"), F.col("status").alias("stored_status"))
        p = cs.edits(entity, ("patch",)).where(F.col("doc.status").isin(ENTITY_STATUSES[entity]))
        parts.append(p.join(stored, "target_id").select(
            F.lit(entity).alias("entity"), "target_id", "change_id", "ts",
            F.col("doc.status").alias("status_to"), "stored_status"))
    seq = number_rows(_union(parts), ["ts", "change_id"], ["entity", "target_id"], name="n")
    prev = seq.select("entity", "target_id", (F.col("n") + 1).alias("n"), F.col("status_to").alias("_prev"))
    j = seq.join(prev, ["entity", "target_id", "n"], "left")
    status_from = F.when(F.col("n") == 1, F.col("stored_status")).otherwise(F.col("_prev"))
    return j.select("entity", "target_id", "change_id", "ts", status_from.alias("status_from"), "status_to").where(
        ~F.col("status_from").eqNullSafe(F.col("status_to")))


def diff_fields(spark: SparkSession, location: str) -> DataFrame:
    """Sent fields of master-row patches whose value differs from the stored one."""
    cs = _cs(spark, location)
    parts = []
    for entity in ("supplier", "item"):
        table = ENTITY_TABLES[entity]
        columns = {f.name for f in TABLES[table].fields}
        fields = [f for f in DOCUMENTS[entity].fields if f.name in columns]
        stored = cs.t[table].select(F.col(KEYS[table]).alias("target_id"),
                                    *[F.col(f.name).alias(f"_old_{f.name}") for f in fields])
        rows = cs.edits(entity, ("patch",)).join(stored, "target_id")
        variant = F.try_parse_json("document")
        entries = F.array(*[
            F.when(sent(f.name) & ~F.col(f"doc.{f.name}").eqNullSafe(F.col(f"_old_{f.name}")), F.struct(
                F.lit(f.name).alias("path"),
                F.coalesce(F.to_json(F.variant_get(variant, f"$.{f.name}", "variant")), F.lit("null")).alias("current"),
                F.coalesce(F.to_json(F.col(f"_old_{f.name}").cast("variant")), F.lit("null")).alias("previous"),
            ))
            for f in fields
        ])
        parts.append(rows.select("change_id", F.inline(F.array_compact(entries))))
    return _union(parts)


def reconcile_children(spark: SparkSession, location: str) -> DataFrame:
    """Label sent purchase lines of edited orders as update or create, and unsent stored lines as delete."""
    cs = _cs(spark, location)
    orders = cs.t["purchase_orders"].select(F.col("purchase_order_id").alias("target_id"))
    rows = cs.edits("purchase_order", ("patch",)).where(F.col("doc.purchase_order_details").isNotNull()).join(
        orders, "target_id", "left_semi")
    ids = F.col("doc.purchase_order_details.purchase_order_details_id")
    tagged = rows.select("change_id", "target_id", F.posexplode(F.transform(
        "doc.purchase_order_details",
        lambda x, i: F.struct(x["purchase_order_details_id"].alias("child_id"),
                              (F.array_position(ids, x["purchase_order_details_id"]) == i + 1).alias("first_use")),
    )).alias("position", "s")).select("change_id", "target_id", "position", "s.child_id", "s.first_use")
    lines = cs.t["purchase_lines"].select(F.col("purchase_order_id").alias("target_id"),
                                          F.col("purchase_order_details_id").alias("child_id")).distinct()
    known = tagged.join(lines.withColumn("_stored", F.lit(True)), ["target_id", "child_id"], "left")
    action = F.when(F.coalesce("_stored", F.lit(False)) & F.coalesce("first_use", F.lit(False)), "update").otherwise("create")
    sent_rows = known.select("change_id", F.col("position").cast("int").alias("position"), "child_id",
                             action.alias("action"))
    sent_ids = tagged.where(F.col("child_id").isNotNull()).select("change_id", "child_id").distinct()
    deletes = split_join(rows.select("change_id", "target_id"), lines, "target_id").join(
        sent_ids, ["change_id", "child_id"], "left_anti"
    ).select("change_id", F.lit(None).cast("int").alias("position"), "child_id", F.lit("delete").alias("action"))
    return sent_rows.unionByName(deletes)


def repair_dates(spark: SparkSession, location: str, now=DEFAULT_RUN_TIME) -> DataFrame:
    """Sale dates as sent, turned into UTC timestamps; unparseable text becomes ``now``."""
    rows = _cs(spark, location).edits("sale").where(sent("sales_date") & F.col("doc.sales_date").isNotNull())
    raw = F.col("doc.sales_date")
    return rows.select("change_id", raw.alias("sales_date_raw"),
                       F.coalesce(parse_iso_instant(raw), ts_literal(now)).alias("sales_date"))


def coerce_booleans(spark: SparkSession, location: str) -> DataFrame:
    """Every top-level text value of incoming documents, read as a boolean strictly and leniently.

    Strict: true only for exactly ``true``.  Lenient: ``true`` or ``false`` in any case,
    other text gives null and the text itself is kept beside it.
    """
    changes = distinct_changes(Ledger(spark, location)["change_requests"]).where(F.col("document").isNotNull())
    as_map = F.from_json(F.col("document"), "map<string,string>", {"mode": "PERMISSIVE"})
    pairs = changes.select("change_id", "entity", F.explode(as_map).alias("field", "value"))
    lowered = F.lower(F.col("value"))
    return pairs.select(
        "change_id", "entity", "field", "value",
        F.coalesce(F.col("value") == "true", F.lit(False)).alias("strict"),
        F.when(lowered.isin("true", "false"), lowered == "true").alias("lenient"),
    )
