"""Recall traces, draw proposals and movement reports against plain restatements."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from lotledger.plans import flow_reports as fr
from lotledger.plans.sql import reference_sql
from lotledger.plans.stock_reports import batch_input_cost, stock_on_hand
from lotledger.sources.tables import Ledger
from tests.helpers import assert_matches_sql
from tests.ledger_builder import write_ledger


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["item_turnover", "lot_consumption_by_document"])
def test_report_matches_reference_sql(spark, data_dir, name, scale):
    location = os.path.join(data_dir, scale)
    assert_matches_sql(getattr(fr, name)(spark, location), location, reference_sql(name))


def test_supplier_quality_matches_reference_sql(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    assert_matches_sql(fr.supplier_lot_quality(spark, location), location, reference_sql("supplier_lot_quality"))


def test_turnover_is_continuous_and_ends_at_the_stock_on_hand(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    months = defaultdict(list)
    for r in fr.item_turnover(spark, location).orderBy("month").collect():
        months[r.inventory_id].append(r)
    left = {r.inventory_id: r.remaining_stocks.remaining_quantity for r in stock_on_hand(spark, location).collect()}
    for item, rows in months.items():
        assert all(a.closing_quantity == b.opening_quantity for a, b in zip(rows, rows[1:]))
        assert rows[0].opening_quantity == 0 and rows[-1].closing_quantity == left[item]


def test_consumption_adds_up_to_the_cost_of_batches(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    cost = defaultdict(float)
    for r in fr.lot_consumption_by_document(spark, location).where("document_kind = 'batch'").collect():
        cost[r.document_id] += r.total_cost
    for r in batch_input_cost(spark, location).collect():
        assert cost[r.batch_order_id] == pytest.approx(r.drawn_cost or 0, abs=1e-6)


def plain_trace(t: dict, recalled: list[str]) -> dict:
    """Breadth-first search over dictionaries."""
    document = {("b", r["batch_order_details_id"]): ("batch", r["batch_order_id"]) for r in t["batch_lines"]}
    document |= {("s", r["sales_details_id"]): ("sale", r["sales_id"]) for r in t["sale_details"]}
    below = defaultdict(set)
    for d in t["stock_draws"]:
        for line in (("b", d["batch_order_details_id"]), ("s", d["sales_details_id"])):
            if line in document:
                below["lot", d["item_stock_in_id"]].add(document[line])
    for lot in t["stock_lots"]:
        below["batch", lot["batch_order_id"]].add(("lot", lot["item_stock_in_id"]))
    known = {r["item_stock_in_id"] for r in t["stock_lots"]}
    steps = {("lot", x): 0 for x in recalled if x in known}
    level = list(steps)
    while level:
        found = {b: steps[a] + 1 for a in level for b in below[a] if b not in steps}
        steps |= found
        level = list(found)
    return steps


def tables_of(spark, location: str, *names: str) -> dict:
    t = Ledger(spark, location)
    return {n: [r.asDict() for r in t[n].collect()] for n in names}


TRACED = ("stock_lots", "stock_draws", "batch_lines", "sale_details")


def test_trace_against_a_plain_search(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    t = tables_of(spark, location, *TRACED)
    draws = defaultdict(int)
    for d in t["stock_draws"]:
        draws[d["item_stock_in_id"]] += 1
    seq = {r["item_stock_in_id"]: r["id_seq"] for r in t["stock_lots"]}
    hot = min(seq, key=lambda x: (-draws[x], seq[x]))
    for lots, start in ((None, [hot]), ([x for x in list(seq)[:5]] + ["unknown"], list(seq)[:5])):
        got = fr.trace_recalled_lots(spark, location, lots).collect()
        assert {(r.kind, r.id): r.steps for r in got} == plain_trace(t, start) and len(got) == len(plain_trace(t, start))


def test_trace_of_a_loop_ends_and_takes_the_shortest_way(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lotledger.operators.skew.BROADCAST_KEYS", 0)  # as with very many keys
    lots = [{"item_stock_in_id": f"L{i}", "id_seq": i, "quantity": 1.0, "cost": 1.0, "inventory_id": "I", "batch_order_id": b}
            for i, b in ((1, None), (2, "B1"), (3, "B2"), (4, "B3"))]
    # L1 feeds B1, which makes L2; L2 feeds B2 and B1 itself; L3 feeds B3, B1 and a sale; one draw serves a batch and a sale.
    draws = [{"item_stock_out_id": f"D{i}", "id_seq": i, "quantity": 1.0, "status": "used", "item_stock_in_id": lot,
              "batch_order_details_id": b, "sales_details_id": s}
             for i, (lot, b, s) in enumerate([("L1", "b1", None), ("L2", "b2", "s1"), ("L2", "b1", None), ("L3", "b3", None), ("L3", "b1", None),
                                              ("L3", None, "s1"), ("L1", "gone", None), ("gone", "b3", None), ("L1", None, None)])]
    rows = {"stock_lots": lots, "stock_draws": draws,
            "batch_lines": [{"batch_order_details_id": f"b{i}", "id_seq": i, "batch_order_id": f"B{i}"} for i in (1, 2, 3)],
            "sale_details": [{"sales_details_id": "s1", "id_seq": 1, "sales_id": "S1"}]}
    location = write_ledger(spark, str(tmp_path), rows)
    got = {(r.kind, r.id): r.steps for r in fr.trace_recalled_lots(spark, location, ["L1", "L1"]).collect()}
    assert got == {("lot", "L1"): 0, ("batch", "B1"): 1, ("lot", "L2"): 2, ("batch", "B2"): 3, ("sale", "S1"): 3, ("lot", "L3"): 4,
                   ("batch", "B3"): 5, ("lot", "L4"): 6}
    assert fr.trace_recalled_lots(spark, location, ["gone"]).count() == fr.trace_recalled_lots(spark, location, []).count() == 0


def plain_proposal(t: dict) -> set:
    """Serve the lines one after another from dictionaries of lots."""
    exact = lambda x: Decimal(str(x))
    drawn = defaultdict(Decimal)
    for d in t["stock_draws"]:
        for key in ("item_stock_in_id", "batch_order_details_id", "sales_details_id"):
            if d[key] is not None:
                drawn[key, d[key]] += exact(d["quantity"])
    lots = defaultdict(list)
    for r in sorted(t["stock_lots"], key=lambda r: r["id_seq"]):
        left = exact(r["quantity"]) - drawn["item_stock_in_id", r["item_stock_in_id"]]
        if left > 0:
            lots[r["inventory_id"]].append([r["item_stock_in_id"], left])
    open_documents = {r["batch_order_id"] for r in t["batch_orders"] if r["status"] in ("pending", "in_progress")}
    open_documents |= {r["sales_id"] for r in t["sale_orders"] if r["status"] in ("pending", "shipped")}
    lines = [(r["created_at"], r["batch_order_details_id"], "batch", "batch_order_details_id", r["batch_order_id"], r) for r in t["batch_lines"]]
    lines += [(r["created_at"], r["sales_details_id"], "sale", "sales_details_id", r["sales_id"], r) for r in t["sale_details"]]
    out = set()
    for _, line, kind, key, document, r in sorted(lines, key=lambda x: x[:3]):
        need = exact(r["quantity"]) - drawn[key, line] if document in open_documents else 0
        while need > 0:
            queue = lots[r["inventory_id"]]
            if not queue:
                out.add((kind, line, r["inventory_id"], None, float(need)))
                break
            take = min(need, queue[0][1])
            out.add((kind, line, r["inventory_id"], queue[0][0], float(take)))
            need, queue[0][1] = need - take, queue[0][1] - take
            if not queue[0][1]:
                queue.pop(0)
    return out


PROPOSED = (*TRACED, "batch_orders", "sale_orders")


def test_proposal_against_a_plain_loop(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    got = [tuple(r) for r in fr.propose_draws(spark, location).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_proposal(tables_of(spark, location, *PROPOSED))


def test_proposal_where_one_item_has_nearly_all_rows(spark, tmp_path):
    """Made-up lots and lines; the item fills many range slices, and some ends fall together."""
    rnd, start = random.Random(3), dt.datetime(2024, 1, 1)
    item = lambda: "hot" if rnd.random() < 0.9 else rnd.choice("abc")
    rows = {
        "stock_lots": [{"item_stock_in_id": f"L{i:03}", "id_seq": 1000 - i, "quantity": rnd.choice([1.1, 2.2, 3.3, 0.5]), "cost": 1.0, "inventory_id": item()}
                       for i in range(300)],
        "stock_draws": [{"item_stock_out_id": f"D{i}", "id_seq": i, "quantity": rnd.choice([1.1, 0.5, 4.0]), "status": "returned",
                         "item_stock_in_id": f"L{rnd.randrange(300):03}", "batch_order_details_id": rnd.choice([None, f"b{rnd.randrange(200)}"]),
                         "sales_details_id": rnd.choice([None, f"s{rnd.randrange(200)}"])} for i in range(80)],
        "batch_orders": [{"batch_order_id": s, "id_seq": i, "status": s} for i, s in enumerate(("pending", "in_progress", "completed"))],
        "sale_orders": [{"sales_id": s, "id_seq": i, "status": s} for i, s in enumerate(("pending", "shipped", "refunded"))],
        "batch_lines": [{"batch_order_details_id": f"b{i}", "id_seq": i, "quantity": rnd.choice([1.1, 2.2, 0.6]), "inventory_id": item(),
                         "batch_order_id": rnd.choice(["pending", "in_progress", "completed"]), "created_at": start + dt.timedelta(hours=rnd.randrange(90))}
                        for i in range(200)],
        "sale_details": [{"sales_details_id": f"s{i}", "id_seq": i, "quantity": rnd.choice([1.1, 2.2, 3.4]), "inventory_id": item(),
                          "sales_id": rnd.choice(["pending", "shipped", "refunded"]), "created_at": start + dt.timedelta(hours=rnd.randrange(90))}
                         for i in range(200)]}
    location = write_ledger(spark, str(tmp_path), rows)
    got = [tuple(r) for r in fr.propose_draws(spark, location).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_proposal(tables_of(spark, location, *PROPOSED))
    assert fr.propose_draws(spark, write_ledger(spark, str(tmp_path / "none"), {})).count() == 0
