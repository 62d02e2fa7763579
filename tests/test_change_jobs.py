"""Applying changes: deletes, inserts, patches, postings and rounds on small made-up ledgers."""

import pytest
from pyspark.sql import functions as F

from lotledger.operators.numbering import number_rows
from lotledger.plans import admission as ad
from lotledger.plans import change_jobs as cj
from tests.ledger_builder import change, golden_ledger, write_ledger


@pytest.fixture()
def warehouse(spark, tmp_path):
    spark.conf.set("spark.lotledger.warehouse", str(tmp_path / "warehouse"))
    yield str(tmp_path / "warehouse")
    spark.conf.unset("spark.lotledger.warehouse")


def _ledger(spark, tmp_path, changes):
    rows = golden_ledger()
    rows["change_requests"] = changes
    return write_ledger(spark, str(tmp_path / "ledger"), rows)


def test_delete_of_a_purchase_cascades_to_lots_and_draws(spark, tmp_path, warehouse):
    loc = _ledger(spark, tmp_path, [change(1, "purchase_order", "delete", target="P1")])
    removed = {(r.table, r.key) for r in cj.cascade_delete(spark, loc).collect()}
    assert removed == {("purchase_orders", "P1"), ("purchase_lines", "PD1"), ("purchase_lines", "PD2"),
                       ("purchase_lines", "PD3"), ("purchase_lines", "PD4"), ("stock_lots", "L1"),
                       ("stock_lots", "L2"), ("stock_lots", "L3"), ("stock_lots", "L4"), ("stock_draws", "D1"),
                       ("stock_draws", "D2"), ("stock_draws", "D3"), ("stock_draws", "D4")}


def test_delete_of_a_supplier_removes_sale_draws_but_keeps_sales(spark, tmp_path, warehouse):
    loc = _ledger(spark, tmp_path, [change(1, "supplier", "delete", target="S1")])
    removed = {(r.table, r.key) for r in cj.cascade_delete(spark, loc).collect()}
    assert ("stock_draws", "D2") in removed and ("sale_orders", "S1") not in removed


def test_creates_number_after_stored_rows_and_replay_adds_nothing(spark, tmp_path, warehouse):
    doc = {"item_name": "Sugar", "item_measurement": 1, "item_measurement_type": "kg"}
    loc = _ledger(spark, tmp_path, [change(2, "item", "post", doc), change(1, "item", "post", {**doc, "item_name": "Rice"})])
    first = {r.item_name: (r.id_seq, r.inventory_id, r.item_type, r.item_description)
             for r in cj.create_items(spark, loc).collect()}
    assert first["Rice"][0] == 1234568 and first["Sugar"][0] == 1234569
    assert first["Rice"][2:] == ("ingredient", "")
    again = {r.item_name: (r.id_seq, r.inventory_id) for r in cj.create_items(spark, loc).collect()}
    assert again == {k: v[:2] for k, v in first.items()}


def _published(spark, loc, purpose):
    from lotledger.sources.versions import VersionedStore, store_root
    return VersionedStore(spark, store_root(spark, loc, purpose))


def test_change_sets_build_on_each_other_and_a_repeated_one_adds_nothing(spark, tmp_path, warehouse):
    rice = change(1, "item", "post", {"item_name": "Rice", "item_measurement": 1, "item_measurement_type": "kg"})
    sugar = change(2, "item", "post", {"item_name": "Sugar", "item_measurement": 1, "item_measurement_type": "kg"})
    gone = [change(3, "item", "delete", target="I1"), change(4, "item", "delete", target="I2")]
    # The second set delivers the first change again.
    for item_changes, deletes in (([rice], gone[:1]), ([rice, sugar], gone[1:]), ([rice], gone[:1])):
        loc = _ledger(spark, tmp_path, item_changes)
        created = [r.item_name for r in cj.create_items(spark, loc).collect()]
        assert created == [item_changes[-1]["document"].split('"')[3]]
        loc = _ledger(spark, tmp_path, deletes)
        assert ("catalog_items", deletes[0]["target_id"]) in {tuple(r) for r in cj.cascade_delete(spark, loc).collect()}
    store = _published(spark, loc, "create_items")
    assert store.latest() == 2
    assert sorted(r.item_name for r in store.read("catalog_items").collect()) == [
        "Chili Sauce", "Rice", "Salt", "Sugar", "Vinegar"]
    assert store.folders("stock_draws") == store.folders("stock_draws", 1) and len(store.folders("catalog_items")) == 3
    assert [r.inventory_id for r in _published(spark, loc, "cascade_delete").read("catalog_items").collect()] == ["I3"]


def test_one_of_two_writers_of_a_version_wins(spark, tmp_path):
    from lotledger.sources.versions import PublishConflict, VersionedStore
    store = VersionedStore(spark, str(tmp_path / "store"))
    assert store.publish({"numbers": spark.range(3)}) == 1
    with pytest.raises(PublishConflict):
        store.publish({"numbers": spark.range(5)}, follows=0)
    assert store.read("numbers").count() == 3
    assert store.publish({}, {"numbers": spark.range(2)}) == 2 and store.read("numbers").count() == 5


def test_a_later_null_keeps_the_earlier_patch(spark, tmp_path, warehouse):
    base = {"item_name": "Vinegar", "item_measurement": 500, "item_measurement_type": "mL"}
    loc = _ledger(spark, tmp_path, [change(1, "item", "patch", {**base, "item_description": "first patch"}, target="I1"),
                                    change(2, "item", "patch", {**base, "item_description": None}, target="I1")])
    assert [r.item_description for r in cj.update_master_rows(spark, loc).collect()] == ["first patch"]


def test_diff_walks_only_sent_fields(spark, tmp_path, warehouse):
    loc = _ledger(spark, tmp_path, [
        change(1, "item", "patch", {"item_name": "Vinegar", "item_measurement": 500, "item_type": "product"},
               target="I1")])
    got = {(r.path, r.current, r.previous) for r in ad.diff_fields(spark, loc).collect()}
    assert got == {("item_type", '"product"', '"ingredient"')}


def test_reconcile_children_labels_lines(spark, tmp_path, warehouse):
    lines = [{"purchase_order_details_id": "PD1", "quantity": 1, "cost": 1, "inventory_id": "I1"},
             {"purchase_order_details_id": "PD1", "quantity": 2, "cost": 1, "inventory_id": "I1"},
             {"quantity": 3, "cost": 1, "inventory_id": "I1"}]
    doc = {"supplier_id": "S1", "overall_purchase_cost": 5, "purchase_order_details": lines}
    loc = _ledger(spark, tmp_path, [change(1, "purchase_order", "patch", doc, target="P1")])
    got = sorted((r.position if r.position is not None else -1, r.child_id, r.action)
                 for r in ad.reconcile_children(spark, loc).collect())
    assert got == [(-1, "PD2", "delete"), (-1, "PD3", "delete"), (-1, "PD4", "delete"),
                   (0, "PD1", "update"), (1, "PD1", "create"), (2, None, "create")]


def test_guard_transitions_for_batches(spark, tmp_path, warehouse):
    rows = golden_ledger()
    rows["batch_orders"][1]["status"] = "in_progress"
    rows["batch_orders"].append({**rows["batch_orders"][1], "batch_order_id": "B3", "id_seq": 3, "status": "pending"})
    base = {"inventory_id": "I2", "overall_batch_cost": 10, "planned_date": "2025-01-01",
            "planned_production_quantity": 2, "planned_estimated_cost_per_bottle": 5, "batch_order_details": []}
    rows["change_requests"] = [
        change(1, "batch_order", "patch", {**base, "status": "pending"}, target="B2"),
        change(2, "batch_order", "patch", {**base, "status": "pending"}, target="B1"),
        change(3, "batch_order", "patch", {**base, "status": "completed"}, target="B3"),
        change(4, "batch_order", "patch", {**base, "status": "in_progress"}, target="B3"),
    ]
    loc = write_ledger(spark, str(tmp_path / "guard"), rows)
    got = {r.change_id: r.reason for r in ad.guard_transitions(spark, loc).collect()}
    assert got == {1: "back_to_pending", 2: "locked", 3: "missing_actuals", 4: None}
    stamps = {r.change_id: r.processing_start_date for r in ad.stamp_batch_dates(spark, loc).collect()}
    assert set(stamps) == {4} and stamps[4] is not None


def test_purchase_completion_posts_one_lot_per_new_line(spark, tmp_path, warehouse):
    rows = golden_ledger()
    rows["purchase_orders"][0]["status"] = "pending"
    doc = {"supplier_id": "S1", "overall_purchase_cost": 20, "status": "completed", "purchase_order_details": [
        {"purchase_order_details_id": "PD1", "quantity": 10, "cost": 2, "inventory_id": "I1"},
        {"quantity": 4, "cost": 3, "inventory_id": "I2"}]}
    rows["change_requests"] = [change(1, "purchase_order", "patch", doc, target="P1")]
    loc = write_ledger(spark, str(tmp_path / "post"), rows)
    got = [(r.position, r.inventory_id, r.quantity) for r in cj.post_purchase_receipts(spark, loc).collect()]
    assert got == [(1, "I2", 4.0)]


@pytest.mark.parametrize("slices", [1, 4, 7])
def test_number_rows_spreads_a_hot_group(spark, slices):
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(5)] + [(None, i) for i in range(9)]
    df = spark.createDataFrame(rows, "g string, v int")
    numbered = number_rows(df, ["v"], ["g"], name="n", slices=slices)
    assert sorted(map(str, numbered.collect())) == sorted(f"Row(g={g!r}, v={v}, n={v + 1})" for g, v in rows)
    whole = {(r.g, r.v): r.n for r in number_rows(df, ["g", "v"], name="n", slices=slices).collect()}
    in_order = sorted(rows, key=lambda r: (r[0] is not None, r))
    assert whole == {r: i + 1 for i, r in enumerate(in_order)}
    assert number_rows(df.where("v < 0"), ["v"], ["g"], name="n", slices=slices).count() == 0


def test_cascade_leaves_no_orphan(spark, tmp_path, warehouse):
    from lotledger.plans.stock_reports import orphan_counts
    from lotledger.schema import LEDGER_TABLES
    from lotledger.sources.tables import Ledger
    from lotledger.sources.versions import VersionedStore, store_root
    loc = _ledger(spark, tmp_path, [change(1, "item", "delete", target="I1"),
                                    change(2, "supplier", "delete", target="S1")])
    cj.cascade_delete(spark, loc).collect()
    store = VersionedStore(spark, store_root(spark, loc, "cascade_delete"))
    after = Ledger(spark, None, overrides={n: store.read(n) for n in LEDGER_TABLES})
    orphans = {r.reference: r.orphans for r in orphan_counts(after).collect()}
    assert len(orphans) == 17 and set(orphans.values()) == {0}
    assert after["stock_lots"].count() == 1 and after["stock_draws"].count() == 1


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    import os
    from lotledger.plans import stock_reports as sr
    from tests.helpers import normalized
    location = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((normalized(sr.stock_on_hand(spark, location).collect()),
                            normalized(sr.open_lots(spark, location).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_table_is_searched_for_new_rows_once(spark):
    from lotledger.operators.changes import append_rows
    from lotledger.schema import TABLES
    rows = [tuple(f"{f.name} {n}" if f.dataType.simpleString() == "string" else None for f in TABLES["suppliers"].fields) for n in range(3)]
    stored, new = spark.createDataFrame(rows[:2], TABLES["suppliers"]), spark.createDataFrame(rows[1:], TABLES["suppliers"])
    table = append_rows(stored, "suppliers", new)
    assert sorted(r.supplier_id for r in table.collect()) == ["supplier_id 0", "supplier_id 1", "supplier_id 2"]
    # Reading the result again joins nothing.
    assert "Join" not in table._jdf.queryExecution().optimizedPlan().toString()
