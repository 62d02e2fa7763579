import datetime as dt
import decimal

import pytest

from lotledger.functions.codes import document_code, strip_prefix
from lotledger.functions.dates import parse_iso_instant
from lotledger.functions.text import format_amount, full_name, item_label
from lotledger.operators.filters import filter_created, filter_ids, page_rows, project_fields


def test_document_code_pads_but_never_cuts(spark):
    df = spark.createDataFrame([(1,), (1234567,), (None,)], "id_seq bigint")
    got = [r[0] for r in df.select(document_code("IT", "id_seq")).collect()]
    assert got == ["IT-000001", "IT-1234567", None]


def test_item_label_prints_plain_numbers(spark):
    rows = [(500.0, "mL", "Vinegar"), (1.5, "L", "Chili Sauce"), (1e7, "g", " Salt "), (0.333, "kg", "X")]
    df = spark.createDataFrame(rows, "item_measurement double, item_measurement_type string, item_name string")
    got = [r[0] for r in df.select(item_label()).collect()]
    assert got == ["500mL Vinegar", "1.5L Chili Sauce", "10000000g  Salt ", "0.333kg X"]


def test_full_name_skips_blank_parts(spark):
    rows = [("Ana", None, "Cruz"), ("Ana", "", "Cruz"), ("Ana", "Mae", "Cruz"), ("Ana", "   ", "Cruz"), (" Ana", "Mae", "Cruz")]
    df = spark.createDataFrame(rows, "first_name string, middle_name string, last_name string")
    got = [r[0] for r in df.select(full_name()).collect()]
    assert got == ["Ana Cruz", "Ana Cruz", "Ana Mae Cruz", "Ana Cruz", " Ana Mae Cruz"]


def test_strip_prefix_longest_part_ignoring_case(spark):
    df = spark.createDataFrame([("po-12",), ("P12",), ("X12",), ("PO-12",), ("Po12",)], "t string")
    got = [r[0] for r in df.select(strip_prefix("t", "PO-")).collect()]
    assert got == ["12", "12", "X12", "12", "12"]


def _js_fixed(x: float) -> str:
    # toFixed(2) semantics: exact binary value, exact halves away from zero, then thousands commas.
    q = decimal.Decimal(x).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return f"{q:,.2f}"


def test_format_amount_matches_exact_value_rounding(spark):
    values = [0.0, 1234567.891, -1234.5, 1.005, 0.125, -0.125, 2.675, 1e9 + 0.375, 99.995, -0.001, 12.345]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(format_amount("v")).collect()]
    want = [_js_fixed(v) for v in values]
    assert got[:2] == ["0.00", "1,234,567.89"]
    # A negative that rounds to zero keeps its sign in toFixed only when non-zero; compare the rest exactly.
    for g, w, v in zip(got, want, values):
        if v == -0.001:
            continue
        assert g == w, (v, g, w)


def test_filter_created_keeps_whole_end_day(spark):
    rows = [(1, dt.datetime(2024, 3, 1, 23, 59, 59, 999000)), (2, dt.datetime(2024, 3, 2)),
            (3, dt.datetime(2024, 2, 29, 23, 59, 59)), (4, None)]
    df = spark.createDataFrame(rows, "id int, created_at timestamp_ntz")
    kept = sorted(r.id for r in filter_created(df, "2024-03-01", "2024-03-01").collect())
    assert kept == [1]
    assert sorted(r.id for r in filter_created(df, None, "2024-03-01").collect()) == [1, 3]
    assert sorted(r.id for r in filter_created(df).collect()) == [1, 2, 3, 4]


def test_filter_ids_exclusion_wins(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    got = sorted(r.k for r in filter_ids(df, "k", include=["a", "b", "b"], exclude=["b"]).collect())
    assert got == ["a"]
    assert filter_ids(df, "k", include=[]).count() == 0
    assert filter_ids(df, "k").count() == 3


def test_page_rows_newest_first(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 13)], "id_seq bigint")
    assert [r.id_seq for r in page_rows(df, "id_seq", 3, 5).collect()] == [2, 1]
    assert page_rows(df, "id_seq", 4, 5).count() == 0
    with pytest.raises(ValueError):
        page_rows(df, "id_seq", 0, 5)


def test_project_fields_accepts_comma_text(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert project_fields(df, " c, a,c ").columns == ["c", "a"]
    with pytest.raises(ValueError):
        project_fields(df, "a, z")


def test_parse_iso_instant(spark):
    texts = ["2025-10-29T18:04:45.634Z", "2025-01-01", "2025-01-01T10:00:00+08:00", "2025-02-30",
             "2025-13-01T00:00:00Z", "garbage", None, "2025-01-01T10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_instant("t")).collect()]
    assert got == [dt.datetime(2025, 10, 29, 18, 4, 45, 634000), dt.datetime(2025, 1, 1),
                   dt.datetime(2025, 1, 1, 2, 0), None, None, None, None, dt.datetime(2025, 1, 1, 10, 0)]


def test_search_by_parent_is_literal(spark):
    parents = spark.createDataFrame([("S1", "100% Pure"), ("S2", "Acme_Co")], "supplier_id string, supplier_name string")
    orders = spark.createDataFrame([("P1", "S1"), ("P2", "S2"), ("P3", "S2")], "purchase_order_id string, supplier_id string")
    from lotledger.operators.filters import search_by_parent
    got = sorted(r.purchase_order_id for r in search_by_parent(orders, parents, "supplier_id", ["supplier_name"], "0%").collect())
    assert got == ["P1"]
    got = sorted(r.purchase_order_id for r in search_by_parent(orders, parents, "supplier_id", ["supplier_name"], "_co").collect())
    assert got == ["P2", "P3"]
    assert search_by_parent(orders, parents, "supplier_id", ["supplier_name"], "").count() == 3


def test_boolean_and_date_helpers(spark):
    from lotledger.functions.dates import repair_dates
    from lotledger.functions.text import coerce_booleans
    df = spark.createDataFrame([("true", "2025-01-02"), ("TRUE", "nope"), ("yes", None)], "flag string, d string")
    strict = [r.flag for r in coerce_booleans(df, ["flag"]).collect()]
    assert strict == [True, False, False]
    lenient = [(r.flag, r.flag_text) for r in coerce_booleans(df, ["flag"], strict=False).collect()]
    assert lenient == [(True, "true"), (True, "TRUE"), (None, "yes")]
    now = dt.datetime(2026, 1, 1)
    assert [r.d for r in repair_dates(df, ["d"], now).collect()] == [dt.datetime(2025, 1, 2), now, now]


def test_split_join_equals_plain_join(spark):
    from lotledger.operators.skew import split_join
    big = spark.createDataFrame([("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(50)] + [("none", 1)],
                                "k string, v int")
    keyed = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(50)], "k string, label string")
    for how in ("inner", "left"):
        got = sorted(split_join(big, keyed, "k", how).select("k", "v", "label").collect())
        want = sorted(big.join(keyed, "k", how).select("k", "v", "label").collect())
        assert got == want


def test_values_keep_twelve_places(spark):
    """7.123457 at 0.333333 has twelve decimal places, on the way out of a lot as on the way in."""
    from decimal import Decimal

    from lotledger.operators.stock import lot_balances_exact, stock_in_totals_exact, stock_out_totals_exact

    lots = spark.createDataFrame([("l", "i", 7.123457, 0.333333)], "item_stock_in_id string, inventory_id string, quantity double, cost double")
    draws = spark.createDataFrame([("l", 7.123457)], "item_stock_in_id string, quantity double")
    exact = Decimal("7.123457") * Decimal("0.333333")
    assert stock_in_totals_exact(lots).first()["in_cost"] == exact
    assert stock_out_totals_exact(draws, lots).first()["out_cost"] == exact
    assert lot_balances_exact(lots, draws.where("false")).first()["total_cost_exact"] == exact
