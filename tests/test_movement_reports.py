"""Stock cards, sales below cost and listing pages against reference SQL and the reports they must agree with."""

import os

import pytest

from lotledger.plans import listings, movement_reports
from lotledger.plans.sql import reference_sql
from lotledger.plans.stock_reports import stock_on_hand
from tests.helpers import assert_matches_sql
from tests.ledger_builder import T0, golden_ledger, write_ledger


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["stock_card", "sales_below_cost"])
def test_report_matches_reference_sql(spark, data_dir, name, scale):
    location = os.path.join(data_dir, scale)
    assert_matches_sql(getattr(movement_reports, name)(spark, location), location, reference_sql(name))


def test_cards_end_at_the_stock_on_hand(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    last = {}
    for r in movement_reports.stock_card(spark, location).orderBy("inventory_id", "position").collect():
        last[r.inventory_id] = r
    left = {r.inventory_id: r.remaining_stocks for r in stock_on_hand(spark, location).collect()}
    for item, r in last.items():
        assert r.balance_quantity == left[item].remaining_quantity
        assert r.balance_value == pytest.approx(left[item].remaining_cost, abs=1e-6)


def test_sales_are_priced_at_the_lot_received_last(spark, tmp_path):
    """Made-up lots: two at the time of sale, of which the higher running number counts, and a dearer one after it."""
    ledger = golden_ledger()
    later = T0.replace(month=2)
    ledger["stock_lots"] = [{"item_stock_in_id": i, "id_seq": n, "quantity": 1.0, "cost": c, "inventory_id": "I1", "created_at": at}
                            for i, n, c, at in (("a", 2, 7.0, T0), ("b", 1, 50.0, T0), ("c", 3, 90.0, later))]
    ledger["sale_details"] = [{"sales_details_id": f"d{p}", "id_seq": p, "quantity": 2.0, "amount": float(p), "inventory_id": item, "sales_id": "S1"}
                              for p, item in ((5, "I1"), (7, "I1"), (8, "I1"), (1, "I2"))]
    rows = movement_reports.sales_below_cost(spark, write_ledger(spark, str(tmp_path), ledger)).collect()
    assert [(r.sales_details_id, r.item_stock_in_id, r.unit_cost, r.loss) for r in rows] == [("d5", "a", 7.0, 4.0)]


def test_pages_agree_with_their_listings(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    pages = {r.listing: r for r in listings.listing_pages(spark, location, search="a", page=2, take=3).collect()}
    assert len(pages) == 9
    for name, job, value, label in (
            ("suppliers", listings.list_suppliers, "supplier_id", "custom_id"),
            ("purchase_orders", listings.list_purchase_orders, "purchase_order_id", "custom_id"),
            ("batch_orders", listings.list_batch_orders, "batch_order_id", "custom_id"),
            ("supplier_options", listings.supplier_options, "value", "label"), ("item_options", listings.item_options, "value", "label"),
            ("purchase_order_options", listings.purchase_order_options, "value", "label"),
            ("batch_order_options", listings.batch_order_options, "value", "label")):
        want = job(spark, location, search="a", page=2, take=3).select(value, label, "count").collect()
        assert {(r.value, r.label) for r in pages[name].results} == {(r[0], r[1]) for r in want}
        assert all(r[2] == pages[name]["count"] for r in want)


def test_pages_of_a_small_ledger(spark, tmp_path):
    location = write_ledger(spark, str(tmp_path), golden_ledger())
    pages = {r.listing: r for r in listings.listing_pages(spark, location, search="SAuce").collect()}
    assert [x.label for x in pages["item_options"].results] == ["1.5L Chili Sauce"] and pages["items"]["count"] == 1
    assert [x.value for x in pages["batch_orders"].results] == ["B2", "B1"]
    assert pages["sales"]["count"] == 1 and pages["suppliers"]["count"] == 0 and pages["suppliers"].results == []
    assert all(r.results == [] for r in listings.listing_pages(spark, location, page=9).collect())
    hidden = {r.listing: r["count"] for r in listings.listing_pages(spark, location, start="2030-01-01").collect()}
    assert hidden["items"] == 0 and hidden["item_options"] == 3
    with pytest.raises(ValueError):
        listings.listing_pages(spark, location, take=0)
