import os

import pytest

from lotledger.plans import stock_reports as sr

REPORTS = [
    "stock_on_hand", "stock_on_hand_page", "lot_balances", "open_lots", "lot_totals",
    "open_lots_for_batch", "open_lots_for_sale", "stock_in_totals", "stock_out_totals", "cost_draws",
    "lot_origins", "stock_as_of", "stock_movement_by_month", "overdrawn_lots", "draw_item_mismatch",
    "lot_aging", "stock_reconciliation", "batch_input_cost", "sale_cost_of_goods",
    "channel_profit_by_month", "supplier_spend_by_month", "header_total_mismatch", "orphan_references",
]


def test_flagship_totals_reconcile_with_open_lots(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    soh = sr.stock_on_hand(spark, location)
    totals = {r.inventory_id: r.remaining_stocks.remaining_quantity for r in soh.collect()}
    per_item = {}
    for r in sr.lot_totals(spark, location).collect():
        per_item[r.inventory_id] = r.overall_total_remaining_quantity
    for item, q in per_item.items():
        assert totals[item] == pytest.approx(q, abs=1e-6)
    assert sr.stock_reconciliation(spark, location).count() == 0
