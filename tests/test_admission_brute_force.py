"""Admission outcomes on real-shaped data checked against a plain-Python judgement of each change."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq

from lotledger.plans import admission as ad

MOBILE = re.compile(r"(?:09|\+639)[0-9]{9}")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME = re.compile(r"[A-Za-z ]*")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?")

S, N, L = "s", "n", "l"
DRAW = {"item_stock_out_id": S, "status": S, "quantity": N, "item_stock_in_id": S}
SHAPES = {
    "supplier": {"supplier_name": S, "supplier_address": S, "contact_name": S, "contact_no": S, "contact_email": S},
    "item": {"item_name": S, "item_measurement": N, "item_measurement_type": S, "item_type": S, "item_description": S},
    "user": {"first_name": S, "middle_name": S, "last_name": S, "role": S, "email": S, "mobile_no": S},
    "purchase_order": {"supplier_id": S, "status": S, "overall_purchase_cost": N, "order_date": S,
                       "purchase_order_details": (L, {"purchase_order_details_id": S, "quantity": N, "cost": N,
                                                      "inventory_id": S})},
    "batch_order": {"inventory_id": S, "status": S, "overall_batch_cost": N, "planned_date": S, "actual_date": S,
                    "actual_estimated_cost_per_bottle": N, "actual_production_quantity": N,
                    "batch_order_details": (L, {"batch_order_details_id": S, "quantity": N, "inventory_id": S,
                                                "items_stock_out": (L, DRAW)}),
                    "planned_production_quantity": N, "planned_estimated_cost_per_bottle": N,
                    "processing_start_date": S, "processing_end_date": S},
    "sale": {"seller_name": S, "status": S, "sales_type": S, "overall_sales_cost": N, "overall_sales_amount": N,
             "total_profit": N, "sales_date": S,
             "sales_details": (L, {"sales_details_id": S, "quantity": N, "inventory_id": S, "amount": N,
                                   "items_stock_out": (L, DRAW)}), "notes": S},
}
TABLES = {"supplier": ("suppliers", "supplier_id"), "item": ("catalog_items", "inventory_id"),
          "user": ("staff_users", "user_id"), "purchase_order": ("purchase_orders", "purchase_order_id"),
          "batch_order": ("batch_orders", "batch_order_id"), "sale": ("sale_orders", "sales_id")}


def _typed(value, kind):
    if value is None:
        return True
    if kind == S:
        return isinstance(value, str)
    if kind == N:
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    _, shape = kind
    return isinstance(value, list) and all(isinstance(e, dict) and _shape_ok(e, shape) for e in value)


def _shape_ok(doc, shape):
    return all(_typed(doc.get(k), kind) for k, kind in shape.items())


def _text(v):
    return isinstance(v, str) and len(v) >= 1 and not v.startswith(" ")


def _no_lead(v):
    return v is None or not v.startswith(" ")


def _num(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v)) and v >= 1


def _date(v):
    m = ISO.fullmatch(v) if isinstance(v, str) else None
    if not m:
        return False
    y, mo, d, h, mi, sec = m.group(1, 2, 3, 4, 5, 6)
    try:
        dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0))
        return True
    except ValueError:
        return False


def _draws_ok(draws):
    return isinstance(draws, list) and all(
        (d.get("status") is None or d["status"] in ("pending", "returned", "used")) and _num(d.get("quantity"))
        and _text(d.get("item_stock_in_id")) for d in draws)


def _valid(entity, d):
    g = d.get
    if entity == "supplier":
        return (_text(g("supplier_name")) and _no_lead(g("supplier_address")) and _text(g("contact_name"))
                and isinstance(g("contact_no"), str) and MOBILE.fullmatch(g("contact_no")) is not None
                and (g("contact_email") is None or EMAIL.fullmatch(g("contact_email")) is not None))
    if entity == "item":
        return (_text(g("item_name")) and _num(g("item_measurement"))
                and g("item_measurement_type") in ("kg", "g", "mg", "t", "lb", "oz", "L", "mL", "gal")
                and (g("item_type") is None or g("item_type") in ("product", "equipment", "ingredient",
                                                                  "cleaning_material"))
                and _no_lead(g("item_description")))
    if entity == "user":
        def name(v):
            return _text(v) and NAME.fullmatch(v) is not None
        return (name(g("first_name")) and (g("middle_name") in (None, "") or name(g("middle_name")))
                and name(g("last_name")) and g("role") in ("user", "admin", "superadmin")
                and isinstance(g("email"), str) and EMAIL.fullmatch(g("email")) is not None
                and isinstance(g("mobile_no"), str) and MOBILE.fullmatch(g("mobile_no")) is not None)
    if entity == "purchase_order":
        lines = g("purchase_order_details")
        return (_text(g("supplier_id")) and (g("status") is None or g("status") in ("pending", "returned", "cancelled",
                                                                                   "completed"))
                and _num(g("overall_purchase_cost")) and (g("order_date") is None or _date(g("order_date")))
                and isinstance(lines, list) and all(
                    _text(x.get("inventory_id")) and _num(x.get("quantity")) and _num(x.get("cost"))
                    and (x.get("purchase_order_details_id") is None or _text(x.get("purchase_order_details_id")))
                    for x in lines))
    if entity == "batch_order":
        lines = g("batch_order_details")
        return (_text(g("inventory_id")) and _date(g("planned_date"))
                and all(_num(g(f)) for f in ("overall_batch_cost", "planned_production_quantity",
                                             "planned_estimated_cost_per_bottle"))
                and (g("status") is None or g("status") in ("pending", "in_progress", "returned", "cancelled",
                                                           "completed"))
                and all(g(f) is None or _date(g(f)) for f in ("actual_date", "processing_start_date",
                                                               "processing_end_date"))
                and all(g(f) is None or _num(g(f)) for f in ("actual_production_quantity",
                                                             "actual_estimated_cost_per_bottle"))
                and isinstance(lines, list) and all(
                    _text(x.get("inventory_id")) and _num(x.get("quantity")) and _draws_ok(x.get("items_stock_out"))
                    and (x.get("batch_order_details_id") is None or _text(x.get("batch_order_details_id")))
                    for x in lines))
    lines = g("sales_details")
    return (_text(g("seller_name")) and g("sales_type") in ("walk_in", "shopee", "lazada", "tiktok", "facebook")
            and _date(g("sales_date"))
            and all(_num(g(f)) for f in ("overall_sales_cost", "overall_sales_amount", "total_profit"))
            and (g("status") is None or g("status") in ("pending", "shipped", "returned", "cancelled", "refunded",
                                                       "completed"))
            and _no_lead(g("notes"))
            and isinstance(lines, list) and all(
                _text(x.get("inventory_id")) and _num(x.get("quantity")) and _num(x.get("amount"))
                and _draws_ok(x.get("items_stock_out"))
                and (x.get("sales_details_id") is None or _text(x.get("sales_details_id"))) for x in lines))


def _refs(entity, d):
    out = []
    if entity == "purchase_order":
        out.append(("suppliers", d.get("supplier_id")))
        out += [("catalog_items", x.get("inventory_id")) for x in d.get("purchase_order_details") or []]
    if entity in ("batch_order", "sale"):
        if entity == "batch_order":
            out.append(("catalog_items", d.get("inventory_id")))
        for x in d.get("batch_order_details" if entity == "batch_order" else "sales_details") or []:
            out.append(("catalog_items", x.get("inventory_id")))
            out += [("stock_lots", y.get("item_stock_in_id")) for y in x.get("items_stock_out") or []]
    return [(t, v) for t, v in out if v is not None]


def _no_constants(name):
    raise ValueError(name)


def brute_force(location):
    def rows(name):
        return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()

    keys = {t: {r[k] for r in rows(t)} for t, k in TABLES.values()}
    keys["stock_lots"] = {r["item_stock_in_id"] for r in rows("stock_lots")}
    admins = {r["user_id"] for r in rows("staff_users") if r["role"] in ("admin", "superadmin")}
    stored_names = {}
    for r in rows("suppliers"):
        stored_names.setdefault(r["supplier_name"], set()).add(r["supplier_id"])
    changes = {}
    for r in rows("change_requests"):
        changes.setdefault(r["change_id"], r)
    docs = {}
    for cid, r in changes.items():
        doc = None
        if r["document"] is not None:
            try:
                doc = json.loads(r["document"], parse_constant=_no_constants)
            except ValueError:
                doc = ValueError
        docs[cid] = doc
    claims = sorted((r["ts"], cid, docs[cid]["supplier_name"]) for cid, r in changes.items()
                    if r["entity"] == "supplier" and r["op"] in ("post", "patch") and isinstance(docs[cid], dict)
                    and _shape_ok(docs[cid], SHAPES["supplier"]) and docs[cid].get("supplier_name") is not None)
    first = {}
    for ts, cid, name in claims:
        first.setdefault(name, cid)
    out = {}
    for cid, r in changes.items():
        entity, op, doc = r["entity"], r["op"], docs[cid]
        if entity == "account":
            continue
        writes = op in ("post", "patch")
        parsed = doc is None or (isinstance(doc, dict) and _shape_ok(doc, SHAPES[entity]))
        if r["actor_user_id"] not in admins:
            out[cid] = "forbidden"
        elif not parsed or (writes and doc is None):
            out[cid] = "unparseable"
        elif writes and not _valid(entity, doc):
            out[cid] = "invalid"
        elif op in ("patch", "delete") and r["target_id"] not in keys[TABLES[entity][0]]:
            out[cid] = "unknown_target"
        elif writes and any(v not in keys[t] for t, v in _refs(entity, doc)):
            out[cid] = "missing_reference"
        elif writes and entity == "supplier" and doc.get("supplier_name") is not None and (
                first.get(doc["supplier_name"]) != cid
                or stored_names.get(doc["supplier_name"], set()) - {r["target_id"]}):
            out[cid] = "duplicate_value"
        else:
            out[cid] = "accepted"
    return out


def test_outcomes_match_plain_python(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        location = os.path.join(data_dir, scale)
        got = {r.change_id: r.outcome for r in ad.validate_change_requests(spark, location).collect()}
        want = brute_force(location)
        diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
        assert not diff, list(diff.items())[:10]


def _parsed_patches(location, entities):
    def rows(name):
        return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()

    changes = {}
    for r in rows("change_requests"):
        changes.setdefault(r["change_id"], r)
    stored = {}
    for entity in entities:
        table, key = TABLES[entity]
        stored[entity] = {r[key]: r for r in rows(table)}
    out = []
    for cid, r in changes.items():
        if r["entity"] not in entities or r["op"] != "patch" or r["document"] is None:
            continue
        try:
            doc = json.loads(r["document"], parse_constant=_no_constants)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not _shape_ok(doc, SHAPES[r["entity"]]):
            continue
        if r["target_id"] in stored[r["entity"]]:
            out.append((r, doc, stored[r["entity"]][r["target_id"]]))
    return out


def test_guard_transitions_match_plain_python(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    want = {}
    for r, doc, row in _parsed_patches(location, ("purchase_order", "batch_order", "sale")):
        frm = row["status"]
        to = doc.get("status") or frm
        reason = None
        if frm == "completed":
            reason = "locked"
        elif r["entity"] == "batch_order" and frm == "in_progress" and to == "pending":
            reason = "back_to_pending"
        elif r["entity"] == "batch_order" and to == "completed":
            q = doc["actual_production_quantity"] if "actual_production_quantity" in doc else row["actual_production_quantity"]
            c = (doc["actual_estimated_cost_per_bottle"] if "actual_estimated_cost_per_bottle" in doc
                 else row["actual_estimated_cost_per_bottle"])
            if q is None or c is None:
                reason = "missing_actuals"
        want[r["change_id"]] = (r["entity"], frm, to, reason is None, reason)
    got = {r.change_id: (r.entity, r.from_status, r.to_status, r.allowed, r.reason)
           for r in ad.guard_transitions(spark, location).collect()}
    assert got == want


def test_status_history_matches_plain_python(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    by_doc = {}
    for r, doc, row in _parsed_patches(location, ("purchase_order", "batch_order", "sale")):
        from lotledger.schema import ENTITY_STATUSES
        if doc.get("status") in ENTITY_STATUSES[r["entity"]]:
            by_doc.setdefault((r["entity"], r["target_id"]), []).append((r["ts"], r["change_id"], doc["status"],
                                                                          row["status"]))
    want = set()
    for (entity, target), edits in by_doc.items():
        edits.sort()
        previous = edits[0][3]
        for ts, cid, status, _ in edits:
            if status != previous:
                want.add((entity, target, cid, previous, status))
            previous = status
    got = {(r.entity, r.target_id, r.change_id, r.status_from, r.status_to)
           for r in ad.status_history(spark, location).collect()}
    assert got == want


def test_diff_fields_match_plain_python(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    want = {}
    for r, doc, row in _parsed_patches(location, ("supplier", "item")):
        for field in SHAPES[r["entity"]]:
            if field in doc and doc[field] != row[field]:
                want[(r["change_id"], field)] = (doc[field], row[field])
    got = {(x.change_id, x.path): (json.loads(x.current), json.loads(x.previous))
           for x in ad.diff_fields(spark, location).collect()}
    assert got == want


def test_reconcile_children_match_plain_python(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    lines = pq.read_table(os.path.join(location, "purchase_lines.parquet")).to_pylist()
    by_order = {}
    for line in lines:
        by_order.setdefault(line["purchase_order_id"], set()).add(line["purchase_order_details_id"])
    want = set()
    for r, doc, _row in _parsed_patches(location, ("purchase_order",)):
        sent = doc.get("purchase_order_details")
        if sent is None:
            continue
        stored = by_order.get(r["target_id"], set())
        seen = set()
        for i, line in enumerate(sent):
            cid = line.get("purchase_order_details_id")
            action = "update" if cid in stored and cid not in seen else "create"
            if cid is not None:
                seen.add(cid)
            want.add((r["change_id"], i, cid, action))
        sent_ids = {x.get("purchase_order_details_id") for x in sent}
        for cid in stored - sent_ids:
            want.add((r["change_id"], None, cid, "delete"))
    got = {(x.change_id, x.position, x.child_id, x.action) for x in ad.reconcile_children(spark, location).collect()}
    assert got == want


def test_reference_and_name_checks_match_plain_python(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")

    def rows(name):
        return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()

    keys = {"suppliers": {r["supplier_id"] for r in rows("suppliers")},
            "catalog_items": {r["inventory_id"] for r in rows("catalog_items")},
            "stock_lots": {r["item_stock_in_id"] for r in rows("stock_lots")}}
    changes = {}
    for r in rows("change_requests"):
        changes.setdefault(r["change_id"], r)
    fk, names = {}, []
    for cid, r in changes.items():
        if r["op"] not in ("post", "patch") or r["document"] is None:
            continue
        try:
            doc = json.loads(r["document"], parse_constant=_no_constants)
        except ValueError:
            continue
        if r["entity"] not in SHAPES or not isinstance(doc, dict) or not _shape_ok(doc, SHAPES[r["entity"]]):
            continue
        if r["entity"] in ("purchase_order", "batch_order", "sale"):
            refs = _refs(r["entity"], doc)
            missing = sum(1 for t, v in refs if v not in keys[t])
            fk[cid] = (len(refs), missing, missing == 0)
        if r["entity"] == "supplier" and doc.get("supplier_name") is not None:
            names.append((r["ts"], cid, doc["supplier_name"], r["target_id"]))
    got_fk = {x.change_id: (x.checked, x.missing, x.refs_ok) for x in ad.check_foreign_keys(spark, location).collect()}
    assert got_fk == fk
    stored = {}
    for r in rows("suppliers"):
        stored.setdefault(r["supplier_name"], set()).add(r["supplier_id"])
    first = {}
    for ts, cid, name, _ in sorted(names):
        first.setdefault(name, cid)
    want = {cid: (name, first[name] != cid or bool(stored.get(name, set()) - {target}))
            for ts, cid, name, target in names}
    got = {x.change_id: (x.supplier_name, x.taken) for x in ad.check_unique(spark, location).collect()}
    assert got == want


def test_production_postings_match_plain_python(spark, data_dir, tmp_path):
    from lotledger.plans import change_jobs as cj
    location = os.path.join(data_dir, "sf0.01")
    outcomes = brute_force(location)
    lots = pq.read_table(os.path.join(location, "stock_lots.parquet")).to_pylist()
    posted = {r["batch_order_id"] for r in lots if r["batch_order_id"] is not None}
    firsts = {}
    for r, doc, row in _parsed_patches(location, ("batch_order",)):
        if outcomes.get(r["change_id"]) != "accepted" or row["status"] == "completed":
            continue
        to = doc.get("status") or row["status"]
        q = doc["actual_production_quantity"] if "actual_production_quantity" in doc else row["actual_production_quantity"]
        c = (doc["actual_estimated_cost_per_bottle"] if "actual_estimated_cost_per_bottle" in doc
             else row["actual_estimated_cost_per_bottle"])
        if to != "completed" or q is None or c is None or (row["status"] == "in_progress" and to == "pending"):
            continue
        key = (r["ts"], r["change_id"])
        if r["target_id"] not in posted and (r["target_id"] not in firsts or key < firsts[r["target_id"]][0]):
            firsts[r["target_id"]] = (key, (r["change_id"], doc.get("inventory_id") or row["inventory_id"],
                                            float(q), float(c)))
    want = {bid: v for bid, (_, v) in firsts.items()}
    spark.conf.set("spark.lotledger.warehouse", str(tmp_path))
    try:
        got = {x.batch_order_id: (x.change_id, x.inventory_id, x.quantity, x.cost)
               for x in cj.post_production(spark, location).collect()}
    finally:
        spark.conf.unset("spark.lotledger.warehouse")
    assert got == want


def test_item_creates_match_plain_python(spark, data_dir, tmp_path):
    from lotledger.plans import change_jobs as cj
    location = os.path.join(data_dir, "sf0.01")
    outcomes = brute_force(location)
    items = pq.read_table(os.path.join(location, "catalog_items.parquet")).to_pylist()
    base = max(r["id_seq"] for r in items)
    changes = {}
    for r in pq.read_table(os.path.join(location, "change_requests.parquet")).to_pylist():
        changes.setdefault(r["change_id"], r)
    posts = sorted((r["ts"], cid) for cid, r in changes.items()
                   if r["entity"] == "item" and r["op"] == "post" and outcomes.get(cid) == "accepted")
    want = {}
    for rank, (ts, cid) in enumerate(posts, start=1):
        doc = json.loads(changes[cid]["document"])
        want[cid] = (base + rank, doc["item_name"], doc.get("item_type") or "ingredient",
                     doc.get("item_description") or "", float(doc["item_measurement"]), ts)
    spark.conf.set("spark.lotledger.warehouse", str(tmp_path))
    try:
        got = {x.change_id: (x.id_seq, x.item_name, x.item_type, x.item_description, x.item_measurement, x.created_at)
               for x in cj.create_items(spark, location).collect()}
    finally:
        spark.conf.unset("spark.lotledger.warehouse")
    assert got == want and want


def test_purchase_receipts_match_plain_python(spark, data_dir, tmp_path):
    from lotledger.plans import change_jobs as cj
    location = os.path.join(data_dir, "sf0.01")
    outcomes = brute_force(location)
    lines = pq.read_table(os.path.join(location, "purchase_lines.parquet")).to_pylist()
    lots = pq.read_table(os.path.join(location, "stock_lots.parquet")).to_pylist()
    posted = {r["purchase_order_details_id"] for r in lots if r["purchase_order_details_id"] is not None}
    by_order = {}
    for line in lines:
        by_order.setdefault(line["purchase_order_id"], []).append(line)
    firsts = {}
    for r, doc, row in _parsed_patches(location, ("purchase_order",)):
        to = doc.get("status") or row["status"]
        if outcomes.get(r["change_id"]) != "accepted" or row["status"] == "completed" or to != "completed":
            continue
        key = (r["ts"], r["change_id"])
        if r["target_id"] not in firsts or key < firsts[r["target_id"]][0]:
            firsts[r["target_id"]] = (key, r, doc)
    want = set()
    for order, (_, r, doc) in firsts.items():
        stored = sorted(by_order.get(order, []), key=lambda x: (x["id_seq"], x["purchase_order_details_id"]))
        sent = doc.get("purchase_order_details")
        if sent is None:
            for i, line in enumerate(stored):
                if line["purchase_order_details_id"] not in posted:
                    want.add((r["change_id"], i, line["purchase_order_details_id"], line["inventory_id"],
                              line["quantity"], line["cost"]))
            continue
        ids = {x["purchase_order_details_id"] for x in stored}
        seen = set()
        for i, line in enumerate(sent):
            cid = line.get("purchase_order_details_id")
            update = cid in ids and cid not in seen
            if cid is not None:
                seen.add(cid)
            if update and cid in posted:
                continue
            want.add((r["change_id"], i, cid if update else "new", line["inventory_id"], float(line["quantity"]),
                      float(line["cost"])))
    spark.conf.set("spark.lotledger.warehouse", str(tmp_path))
    try:
        rows = cj.post_purchase_receipts(spark, location).collect()
    finally:
        spark.conf.unset("spark.lotledger.warehouse")
    stored_ids = {line["purchase_order_details_id"] for line in lines}
    got = {(x.change_id, x.position, x.purchase_order_details_id if x.purchase_order_details_id in stored_ids else "new",
            x.inventory_id, x.quantity, x.cost) for x in rows}
    assert got == want


def test_master_patches_match_plain_python(spark, data_dir, tmp_path):
    from lotledger.plans import change_jobs as cj
    location = os.path.join(data_dir, "sf0.01")
    outcomes = brute_force(location)
    final = {}
    patched = sorted(((r["ts"], r["change_id"]), r, doc, row) for r, doc, row in _parsed_patches(location, ("item",))
                     if outcomes.get(r["change_id"]) == "accepted")
    for _, r, doc, row in patched:
        state = final.setdefault(r["target_id"], dict(row, patches=0))
        for field in SHAPES["item"]:
            if field in doc and doc[field] is not None:
                state[field] = float(doc[field]) if field == "item_measurement" else doc[field]
        state["updated_at"] = r["ts"]
        state["patches"] += 1
    fields = ["item_name", "item_description", "item_type", "item_measurement", "item_measurement_type",
              "updated_at", "patches"]
    want = {k: tuple(v[f] for f in fields) for k, v in final.items()}
    spark.conf.set("spark.lotledger.warehouse", str(tmp_path))
    try:
        got = {x.inventory_id: tuple(x[f] for f in fields) for x in cj.update_master_rows(spark, location).collect()}
    finally:
        spark.conf.unset("spark.lotledger.warehouse")
    assert got == want


def test_cascade_delete_matches_plain_python(spark, data_dir, tmp_path):
    from lotledger.plans import change_jobs as cj
    from lotledger.schema import CASCADES, KEYS
    location = os.path.join(data_dir, "sf0.01")
    outcomes = brute_force(location)
    tables = {name: pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()
              for name in set(CASCADES) | {c for v in CASCADES.values() for c, _ in v}}
    changes = {}
    for r in pq.read_table(os.path.join(location, "change_requests.parquet")).to_pylist():
        changes.setdefault(r["change_id"], r)
    removed = {name: set() for name in tables}
    for cid, r in changes.items():
        if r["op"] == "delete" and outcomes.get(cid) == "accepted" and r["entity"] in TABLES:
            removed[TABLES[r["entity"]][0]].add(r["target_id"])
    grew = True
    while grew:
        grew = False
        for parent, children in CASCADES.items():
            for child, column in children:
                for row in tables[child]:
                    key = row[KEYS[child]]
                    if row[column] in removed[parent] and key not in removed[child]:
                        removed[child].add(key)
                        grew = True
    want = {(t, k) for t, keys in removed.items() for k in keys}
    spark.conf.set("spark.lotledger.warehouse", str(tmp_path))
    try:
        got = {(x.table, x.key) for x in cj.cascade_delete(spark, location).collect()}
    finally:
        spark.conf.unset("spark.lotledger.warehouse")
    assert got == want and want


def test_audit_outcomes_match_plain_python(spark, data_dir, tmp_path):
    from lotledger.plans import change_jobs as cj
    location = os.path.join(data_dir, "sf0.01")
    outcomes = brute_force(location)
    users = {r["user_id"] for r in pq.read_table(os.path.join(location, "staff_users.parquet")).to_pylist()}
    locked = {}
    for r, doc, row in _parsed_patches(location, ("purchase_order", "batch_order", "sale")):
        frm, to = row["status"], doc.get("status") or row["status"]
        bad = frm == "completed" or (r["entity"] == "batch_order" and frm == "in_progress" and to == "pending")
        if r["entity"] == "batch_order" and not bad and to == "completed":
            q = doc["actual_production_quantity"] if "actual_production_quantity" in doc else row["actual_production_quantity"]
            c = (doc["actual_estimated_cost_per_bottle"] if "actual_estimated_cost_per_bottle" in doc
                 else row["actual_estimated_cost_per_bottle"])
            bad = q is None or c is None
        locked[r["change_id"]] = bad
    changes = {}
    for r in pq.read_table(os.path.join(location, "change_requests.parquet")).to_pylist():
        changes.setdefault(r["change_id"], r)
    want = {}
    for cid, outcome in outcomes.items():
        r = changes[cid]
        if r["actor_user_id"] not in users:
            continue
        ok = outcome == "accepted" and not locked.get(cid, False)
        target = ("new" if r["op"] == "post" else r["target_id"]) if ok else None
        want[cid] = (r["op"], "success" if ok else "failed", ok, target)
    spark.conf.set("spark.lotledger.warehouse", str(tmp_path))
    try:
        rows = cj.audit_changes(spark, location).collect()
    finally:
        spark.conf.unset("spark.lotledger.warehouse")
    got = {x.change_id: (x.action_type, x.action_status, x.error is None,
                         ("new" if x.action_type == "post" and x.target_id else x.target_id)) for x in rows}
    assert got == want


def _iso_utc(text):
    m = ISO.fullmatch(text)
    if not m or not _date(text):
        return None
    value = text.replace(" ", "T")
    if len(value) == 10:
        value += "T00:00:00"
    if value.endswith("Z"):
        value = value[:-1] + "+00:00"
    frac = re.search(r"\.(\d+)", value)
    if frac and len(frac.group(1)) > 6:
        value = value.replace(frac.group(0), "." + frac.group(1)[:6])
    parsed = dt.datetime.fromisoformat(value)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def test_repair_dates_match_plain_python(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    now = dt.datetime(2026, 1, 1)
    changes = {}
    for r in pq.read_table(os.path.join(location, "change_requests.parquet")).to_pylist():
        changes.setdefault(r["change_id"], r)
    want = {}
    for cid, r in changes.items():
        if r["entity"] != "sale" or r["op"] not in ("post", "patch") or r["document"] is None:
            continue
        try:
            doc = json.loads(r["document"], parse_constant=_no_constants)
        except ValueError:
            continue
        if isinstance(doc, dict) and _shape_ok(doc, SHAPES["sale"]) and doc.get("sales_date") is not None:
            want[cid] = (doc["sales_date"], _iso_utc(doc["sales_date"]) or now)
    got = {x.change_id: (x.sales_date_raw, x.sales_date) for x in ad.repair_dates(spark, location, now).collect()}
    assert got == want and want


def test_document_parsing_matches_plain_python(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        location = os.path.join(data_dir, scale)
        changes = {}
        for r in pq.read_table(os.path.join(location, "change_requests.parquet")).to_pylist():
            changes.setdefault(r["change_id"], r)
        want = {}
        for cid, r in changes.items():
            if r["document"] is None:
                want[cid] = (True, [])
                continue
            try:
                doc = json.loads(r["document"], parse_constant=_no_constants)
            except ValueError:
                want[cid] = (False, [])
                continue
            keys = list(doc) if isinstance(doc, dict) else []
            ok = isinstance(doc, dict) and r["entity"] in SHAPES and _shape_ok(doc, SHAPES[r["entity"]])
            want[cid] = (ok, keys)
        got = {x.change_id: (x.parsed, list(x.sent_fields)) for x in ad.read_change_documents(spark, location).collect()}
        assert got == want, scale


def test_entity_validators_match_plain_python(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    changes = {}
    for r in pq.read_table(os.path.join(location, "change_requests.parquet")).to_pylist():
        changes.setdefault(r["change_id"], r)
    jobs = {"supplier": ad.validate_suppliers, "item": ad.validate_items, "user": ad.validate_users,
            "purchase_order": ad.validate_purchase_orders, "batch_order": ad.validate_batch_orders,
            "sale": ad.validate_sales}
    for entity, job in jobs.items():
        ops = ("post",) if entity == "user" else ("post", "patch")
        want = {}
        for cid, r in changes.items():
            if r["entity"] != entity or r["op"] not in ops:
                continue
            try:
                doc = json.loads(r["document"], parse_constant=_no_constants) if r["document"] else None
            except ValueError:
                doc = None
            ok = isinstance(doc, dict) and _shape_ok(doc, SHAPES[entity]) and _valid(entity, doc)
            want[cid] = ok
        rows = job(spark, location).collect()
        assert {x.change_id: x.valid for x in rows} == want, entity
        assert all((len(x.errors) == 0) == x.valid for x in rows)
