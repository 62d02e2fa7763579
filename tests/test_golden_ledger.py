import pytest

from lotledger.plans import stock_reports as sr
from tests.ledger_builder import golden_ledger, write_ledger


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_ledger(spark, str(tmp_path_factory.mktemp("golden")), golden_ledger())


def _by_lot(df, value):
    return {r.item_stock_in_id: (r.remaining_quantity, r.total_cost, getattr(r, value, None)) for r in df.collect()}


def test_stock_on_hand(spark, golden):
    rows = {r.inventory_id: r for r in sr.stock_on_hand(spark, golden).collect()}
    assert rows["I3"].custom_id == "IT-1234567"
    assert tuple(rows["I3"].remaining_stocks) == (0.0, 0.0)
    assert tuple(rows["I2"].total_stock_in) == (8.0, 40.0)
    assert tuple(rows["I2"].total_stock_out) == (3.0, 15.0)
    assert tuple(rows["I1"].total_stock_in) == (25.0, 69.0)
    assert tuple(rows["I1"].total_stock_out) == (16.0, 39.5)
    assert tuple(rows["I1"].remaining_stocks) == (9.0, 29.5)


def test_open_lots_and_totals(spark, golden):
    lots = {r.item_stock_in_id: (r.remaining_quantity, r.total_cost, r.rank_in_item)
            for r in sr.open_lots(spark, golden, items=["I1"]).collect()}
    assert lots == {"L1": (4.0, 8.0, 1), "L3": (-1.0, -2.5, 2), "L4": (6.0, 24.0, 3)}
    totals = {r.inventory_id: (r.overall_total_remaining_quantity, r.overall_total_cost, r["count"])
              for r in sr.lot_totals(spark, golden).collect()}
    assert totals["I1"] == (9.0, 29.5, 4)


def test_open_lots_for_batch_is_null_sensitive(spark, golden):
    got = _by_lot(sr.open_lots_for_batch(spark, golden, "B1"), "purchase_order_id")
    assert {k: v[:2] for k, v in got.items() if k != "L5"} == {
        "L1": (10.0, 20.0), "L2": (5.0, 15.0), "L3": (-1.0, -2.5), "L4": (6.0, 24.0)}
    assert got["L1"][2] == "PO-000001"
    plain = _by_lot(sr.open_lots_for_batch(spark, golden, "B1", null_aware=False), "purchase_order_id")
    assert plain["L1"][:2] == (8.0, 16.0)
    unknown = _by_lot(sr.open_lots_for_batch(spark, golden, "no-such-batch"), "purchase_order_id")
    assert "L2" not in unknown and unknown["L1"][:2] == (4.0, 8.0)


def test_open_lots_for_sale(spark, golden):
    got = _by_lot(sr.open_lots_for_sale(spark, golden, "S1"), "batch_order_id")
    assert {k: v[:2] for k, v in got.items() if k != "L5"} == {
        "L1": (10.0, 20.0), "L2": (5.0, 15.0), "L3": (4.0, 10.0), "L4": (6.0, 24.0)}
    assert got["L5"][2] == "BO-000001" and got["L1"][2] is None
    plain = _by_lot(sr.open_lots_for_sale(spark, golden, "S1", null_aware=False), "batch_order_id")
    assert "L2" not in plain and plain["L1"][:2] == (6.0, 12.0) and plain["L3"][:2] == (-1.0, -2.5)


def test_exact_sums_use_up_a_lot(spark, tmp_path):
    # 1.1 + 2.2 uses up a lot of 3.3 exactly; as doubles the sum would be 3.3000000000000003.
    rows = {"catalog_items": [{"inventory_id": "I", "id_seq": 1, "item_name": "X", "item_description": "",
                               "item_type": "ingredient", "item_measurement": 1.0, "item_measurement_type": "kg"}],
            "stock_lots": [{"item_stock_in_id": "L", "id_seq": 1, "quantity": 3.3, "cost": 1.0, "inventory_id": "I"}],
            "stock_draws": [{"item_stock_out_id": f"D{i}", "id_seq": i, "quantity": q, "status": "used",
                             "item_stock_in_id": "L"} for i, q in ((1, 1.1), (2, 2.2))]}
    loc = write_ledger(spark, str(tmp_path), rows)
    assert sr.lot_balances(spark, loc).count() == 0
    assert sr.stock_on_hand(spark, loc).first().remaining_stocks.remaining_quantity == 0.0
