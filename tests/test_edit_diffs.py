"""Field-level diffs of edited documents, their audit entries, and backfilled lots, against plain restatements.

All change documents of the small ledgers are made up for the tests.
"""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from lotledger.plans import change_jobs as cj
from lotledger.schema import  LEDGER_TABLES, TABLES
from lotledger.sources.tables import Ledger
from lotledger.sources.versions import VersionedStore, store_root
from tests.ledger_builder import T0, change, golden_ledger, write_ledger


def shown(value):
    if isinstance(value, dt.datetime):
        return value.isoformat(timespec="milliseconds") + "Z"
    if isinstance(value, (int, float)):
        text = f"{Decimal(str(value)):f}"
        return text.rstrip("0").rstrip(".") if "." in text else text
    return value


def as_text(document: str) -> str:
    """JSON with sorted keys in which 3 and 3.0 are the same."""
    return json.dumps(json.loads(document, parse_int=float), sort_keys=True)


def plain_diff(sent: dict, stored: dict, table: str, path: str):
    for field in TABLES[table].names:
        if field in sent:
            old, new = stored[field], sent[field]
            if isinstance(old, dt.datetime) or (old is None and TABLES[table][field].dataType.typeName() == "timestamp_ntz"):
                new = dt.datetime.fromisoformat(new.replace("Z", "+00:00")).replace(tzinfo=None) if new else None
            if new != old:
                yield path + field, shown(new), shown(old), None


SALE = {"seller_name": "Ana", "status": "shipped", "sales_type": "walk_in", "overall_sales_cost": 15, "overall_sales_amount": 30.0, "total_profit": 15.50,
        "sales_date": "2024-01-01T08:00:00+08:00", "unknown": 1, "notes": None, "sales_details": [
            {"sales_details_id": "SD1", "quantity": 3.0, "inventory_id": "I2", "amount": 12345678.25, "items_stock_out": [
                {"quantity": 3, "item_stock_in_id": "L4"}, {"quantity": 1.0, "item_stock_in_id": "L1"}]},
            {"quantity": 2.0, "inventory_id": "I1", "amount": 1.0, "items_stock_out": []},
            {"quantity": 1.0, "inventory_id": "I1", "amount": 1.0, "items_stock_out": []}]}


@pytest.fixture()
def edited(spark, tmp_path):
    spark.conf.set("spark.lotledger.warehouse", str(tmp_path / "warehouse"))
    rows = golden_ledger()
    rows["change_requests"] = [
        change(1, "sale", "patch", SALE, target="S1"), change(2, "sale", "patch", SALE, target="S1", actor="clerk-1"),
        change(3, "sale", "patch", SALE, target="none"),
        change(4, "supplier", "patch", {"supplier_name": "Acme Foods", "contact_name": "Mia Lim", "contact_no": "09123456789"}, target="S1"),
        change(5, "item", "post", {"item_name": "Rice", "item_measurement": 5, "item_measurement_type": "kg"}), change(6, "item", "delete", target="I3")]
    yield write_ledger(spark, str(tmp_path / "ledger"), rows)
    spark.conf.unset("spark.lotledger.warehouse")


def test_the_audit_log_holds_changed_values_of_successes_alone(spark, edited):
    log = {r.change_id: r for r in cj.audit_changes(spark, edited).collect()}
    fields = {i: {e["key"]: (e["currentValue"], e["previousValue"]) for e in r.updated_fields} for i, r in log.items()}
    assert {i: r.action_status for i, r in log.items()} == {1: "success", 2: "failed", 3: "failed", 4: "success", 5: "success", 6: "success"}
    assert fields[2] == fields[3] == {} and fields[4] == {"contact_name": ("Mia Lim", "Lia Santos")}
    assert fields[1]["status"] == ("shipped", "pending") and "seller_name" not in fields[1] and len(fields[1]) == 7
    assert fields[5]["item_name"] == ('"Rice"', None) and fields[6]["item_name"] == (None, "Salt")


def test_backfilled_lots_are_posted_once(spark, tmp_path):
    rows = golden_ledger()
    rows["purchase_lines"] += [{"purchase_order_details_id": "PD9", "id_seq": 9, "quantity": 2.0, "cost": 7.0, "inventory_id": "I3", "purchase_order_id": "P1"},
                               {"purchase_order_details_id": "PDx", "id_seq": 10, "quantity": 2.0, "cost": 7.0, "inventory_id": "I3", "purchase_order_id": "P2"}]
    rows["purchase_orders"] += [{"purchase_order_id": "P2", "id_seq": 2, "supplier_id": "S1", "status": "pending"}]
    done = {"inventory_id": "I2", "status": "completed", "actual_production_quantity": 3.0}
    rows["batch_orders"] += [{"batch_order_id": "B3", "id_seq": 3, **done, "actual_estimated_cost_per_bottle": 1.5}, {"batch_order_id": "B4", "id_seq": 4, **done}]
    location = write_ledger(spark, str(tmp_path / "ledger"), rows)
    spark.conf.set("spark.lotledger.warehouse", str(tmp_path / "warehouse"))
    try:
        want = {("purchase", "PD9", "I3", 2.0, 7.0, True), ("batch", "B3", "I2", 3.0, 1.5, True), ("batch", "B4", "I2", 3.0, None, False)}
        for _ in range(2):
            assert {tuple(r) for r in cj.backfill_missing_lots(spark, location).collect()} == want
        store = VersionedStore(spark, store_root(spark, location, "backfill_missing_lots"))
        after = Ledger(spark, location, {n: store.read(n) for n in LEDGER_TABLES})
        assert store.latest() == 1 and after["stock_lots"].count() == 7
        new = {r.purchase_order_details_id or r.batch_order_id: r for r in after["stock_lots"].where("id_seq > 5").collect()}
        assert set(new) == {"PD9", "B3"} and {r.id_seq for r in new.values()} == {6, 7} and new["PD9"].created_at == T0
        assert [r.source_id for r in cj.missing_lots(after).collect()] == ["B4"]
    finally:
        spark.conf.unset("spark.lotledger.warehouse")
