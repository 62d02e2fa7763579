"""Admission of change requests: parsing, rules and the outcome order.

Every change document here is made up for the tests, including the deliberately broken ones.
"""

import os

import pytest

from lotledger.plans import admission as ad
from tests.ledger_builder import change, golden_ledger, write_ledger

GOOD_SUPPLIER = {"supplier_name": "New Co", "contact_name": "Mia Lim", "contact_no": "+639123456789"}
GOOD_ITEM = {"item_name": "Sugar", "item_measurement": 1, "item_measurement_type": "kg"}
GOOD_PO = {"supplier_id": "S1", "overall_purchase_cost": 10.5,
           "purchase_order_details": [{"quantity": 1, "cost": 1, "inventory_id": "I1"}]}
GOOD_SALE = {"seller_name": "Ana", "sales_type": "shopee", "overall_sales_cost": 5, "overall_sales_amount": 9,
             "total_profit": 4, "sales_date": "2025-11-02T10:00:00.000Z",
             "sales_details": [{"quantity": 1, "inventory_id": "I2", "amount": 9,
                                "items_stock_out": [{"quantity": 1, "item_stock_in_id": "L5"}]}]}


def _changes():
    rows = [
        change(1, "supplier", "post", GOOD_SUPPLIER),
        change(2, "supplier", "post", {**GOOD_SUPPLIER, "contact_no": "0912345678\n"}),
        change(3, "supplier", "post", GOOD_SUPPLIER, actor="clerk-1"),
        change(4, "supplier", "post", '{"supplier_name": "Cut'),
        change(5, "supplier", "post", "[]"),
        change(6, "item", "post", {**GOOD_ITEM, "item_measurement": "1.5L"}),
        change(7, "item", "post", {**GOOD_ITEM, "item_measurement_type": "ml", "extra": True}),
        change(8, "item", "post", {**GOOD_ITEM, "unknown_field": [1, 2]}),
        change(9, "purchase_order", "post", GOOD_PO),
        change(10, "purchase_order", "post", {**GOOD_PO, "supplier_id": "nobody"}),
        change(11, "purchase_order", "post", {**GOOD_PO, "purchase_order_details": [
            {"quantity": 1, "cost": 1, "inventory_id": "I1"}, {"quantity": 0.5, "cost": 1, "inventory_id": "I1"}]}),
        change(12, "purchase_order", "patch", {"status": "cancelled"}, target="P1"),
        change(13, "purchase_order", "delete", None, target="P-missing"),
        change(14, "sale", "post", GOOD_SALE),
        change(15, "sale", "post", {**GOOD_SALE, "total_profit": 0}),
        change(16, "supplier", "post", {**GOOD_SUPPLIER, "supplier_name": "Acme Foods"}),
        change(17, "supplier", "post", GOOD_SUPPLIER),
        change(18, "account", "login", None, target="admin-1"),
        change(19, "item", "post", None),
        change(20, "user", "post", {"first_name": "Jo3", "last_name": "Tan", "role": "admin",
                                    "email": "jo@example.com", "mobile_no": "09123456789"}),
    ]
    # Change 1 is delivered twice, the copy later in the file.
    return rows + [rows[0]]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    rows = golden_ledger()
    rows["change_requests"] = _changes()
    return write_ledger(spark, str(tmp_path_factory.mktemp("admission")), rows)


def test_outcomes_follow_the_fixed_order(spark, ledger):
    got = {r.change_id: r.outcome for r in ad.validate_change_requests(spark, ledger).collect()}
    assert got == {
        1: "accepted", 2: "invalid", 3: "forbidden", 4: "unparseable", 5: "unparseable", 6: "unparseable",
        7: "invalid", 8: "accepted", 9: "accepted", 10: "missing_reference", 11: "invalid", 12: "invalid",
        13: "unknown_target", 14: "accepted", 15: "invalid", 16: "duplicate_value", 17: "duplicate_value",
        19: "unparseable", 20: "invalid",
    }


def test_valid_and_rejected_partition_the_input(spark, ledger):
    v = ad.validate_purchase_orders(spark, ledger).collect()
    assert sorted(r.change_id for r in v) == [9, 10, 11, 12]
    bad = {r.change_id: [(e.path, e.rule) for e in r.errors] for r in v if not r.valid}
    assert bad == {11: [("purchase_order_details.1.quantity", "min")], 12: [
        ("supplier_id", "text"), ("overall_purchase_cost", "min"), ("purchase_order_details", "list")]}


def test_documents_are_parsed_strictly(spark, ledger):
    docs = {r.change_id: (r.parsed, r.sent_fields) for r in ad.read_change_documents(spark, ledger).collect()}
    assert docs[4][0] is False and docs[5][0] is False and docs[6][0] is False
    assert docs[8] == (True, ["item_name", "item_measurement", "item_measurement_type", "unknown_field"])
    assert docs[18] == (True, [])
    assert len(docs) == 20


def test_string_checks(spark, ledger):
    got = {r.change_id: (r.name_ok, r.mobile_ok, r.email_ok) for r in ad.check_strings(spark, ledger).collect()}
    assert got[1] == (True, True, True)
    assert got[2] == (True, False, True)


def test_uniqueness_earliest_claimant_wins(spark, ledger):
    got = {r.change_id: r.taken for r in ad.check_unique(spark, ledger).collect()}
    assert got[1] is False and got[17] is True and got[16] is True


def test_dedupe_counts_copies_and_orders_by_time(spark, ledger):
    rows = ad.dedupe_change_requests(spark, ledger).collect()
    assert len(rows) == 20
    first = [r for r in rows if r.change_id == 1][0]
    assert first.copies == 2 and first.apply_rank == 1
    assert sorted(r.apply_rank for r in rows) == list(range(1, 21))


def test_whole_data_outcome_per_change(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    out = ad.validate_change_requests(spark, location)
    docs = ad.read_change_documents(spark, location)
    assert out.count() == out.select("change_id").distinct().count()
    assert out.count() == docs.where("entity != 'account'").count()
    assert {r.outcome for r in out.collect()} <= set(ad.OUTCOMES)


@pytest.mark.parametrize("name", ["dedupe_change_requests", "check_actor_roles"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_envelope_checks_match_reference_sql(spark, data_dir, name, scale):
    from lotledger.plans.sql import reference_sql
    from tests.helpers import assert_matches_sql
    location = os.path.join(data_dir, scale)
    assert_matches_sql(getattr(ad, name)(spark, location), location, reference_sql(name))
