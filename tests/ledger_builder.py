"""Writing small hand-built ledgers as Parquet tables, for tests.

All rows are made up for the tests; unspecified columns are filled with neutral values.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from lotledger.schema import TABLES

T0 = dt.datetime(2024, 1, 1)


def _default(name, field):
    if field in ("created_at", "updated_at"):
        return T0
    return None


def write_ledger(spark, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write every declared table (empty unless given) under ``folder``; returns ``folder``."""
    for name, schema in TABLES.items():
        given = rows.get(name, [])
        data = [tuple(r.get(f.name, _default(name, f.name)) for f in schema.fields) for r in given]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def change(change_id, entity, op, doc=None, actor="admin-1", target=None, ts=None):
    """One change request row; ``doc`` may be a dict (sent as JSON) or raw text."""
    text = doc if (doc is None or isinstance(doc, str)) else json.dumps(doc)
    return {"change_id": change_id, "actor_user_id": actor, "ts": ts or T0 + dt.timedelta(hours=change_id),
            "entity": entity, "op": op, "target_id": target, "document": text}


def golden_ledger() -> dict[str, list[dict]]:
    """Three items, five lots and their draws, separating the stock rules that matter.

    I1 has four purchase lots, I2 one batch lot, I3 none.  Draws of every status count; L3
    is overdrawn; L2 is used up exactly.
    """
    items = [
        {"inventory_id": "I1", "id_seq": 1, "item_name": "Vinegar", "item_description": "", "item_type": "ingredient",
         "item_measurement": 500.0, "item_measurement_type": "mL"},
        {"inventory_id": "I2", "id_seq": 2, "item_name": "Chili Sauce", "item_description": "", "item_type": "product",
         "item_measurement": 1.5, "item_measurement_type": "L"},
        {"inventory_id": "I3", "id_seq": 1234567, "item_name": "Salt", "item_description": "",
         "item_type": "ingredient", "item_measurement": 1.0, "item_measurement_type": "kg"},
    ]
    users = [{"user_id": "admin-1", "first_name": "Ana", "last_name": "Cruz", "full_name": "Ana Cruz",
              "role": "admin", "email": "ana@example.com"},
             {"user_id": "clerk-1", "first_name": "Ben", "last_name": "Reyes", "full_name": "Ben Reyes",
              "role": "user", "email": "ben@example.com"}]
    suppliers = [{"supplier_id": "S1", "id_seq": 1, "supplier_name": "Acme Foods", "contact_name": "Lia Santos",
                  "contact_no": "09123456789"}]
    po = [{"purchase_order_id": "P1", "id_seq": 1, "supplier_id": "S1", "status": "completed",
           "order_by_user_id": "admin-1", "overall_purchase_cost": 69.0, "order_date": T0}]
    pl = [{"purchase_order_details_id": f"PD{i}", "id_seq": i, "quantity": q, "cost": c, "inventory_id": "I1",
           "purchase_order_id": "P1"} for i, q, c in ((1, 10.0, 2.0), (2, 5.0, 3.0), (3, 4.0, 2.5), (4, 6.0, 4.0))]
    bo = [{"batch_order_id": "B1", "id_seq": 1, "inventory_id": "I2", "order_by_user_id": "admin-1",
           "status": "completed", "overall_batch_cost": 40.0, "planned_production_quantity": 8.0,
           "planned_estimated_cost_per_bottle": 5.0, "actual_production_quantity": 8.0,
           "actual_estimated_cost_per_bottle": 5.0, "planned_date": T0},
          {"batch_order_id": "B2", "id_seq": 2, "inventory_id": "I2", "order_by_user_id": "admin-1",
           "status": "cancelled", "overall_batch_cost": 10.0, "planned_production_quantity": 2.0,
           "planned_estimated_cost_per_bottle": 5.0, "planned_date": T0}]
    bl = [{"batch_order_details_id": "BD1", "id_seq": 1, "quantity": 9.0, "inventory_id": "I1", "batch_order_id": "B1"},
          {"batch_order_details_id": "BD2", "id_seq": 2, "quantity": 5.0, "inventory_id": "I1", "batch_order_id": "B2"}]
    so = [{"sales_id": "S1", "id_seq": 1, "created_by_user_id": "admin-1", "overall_sales_cost": 15.0,
           "overall_sales_amount": 30.0, "total_profit": 15.0, "sales_date": T0, "seller_name": "Ana",
           "sales_type": "walk_in", "status": "pending"}]
    sd = [{"sales_details_id": "SD1", "id_seq": 1, "quantity": 3.0, "amount": 10.0, "inventory_id": "I2", "sales_id": "S1"},
          {"sales_details_id": "SD2", "id_seq": 2, "quantity": 2.0, "amount": 0.0, "inventory_id": "I1", "sales_id": "S1"}]
    lots = [{"item_stock_in_id": f"L{i}", "id_seq": i, "quantity": q, "cost": c, "inventory_id": item,
             "purchase_order_details_id": pd, "batch_order_id": b}
            for i, item, q, c, pd, b in ((1, "I1", 10.0, 2.0, "PD1", None), (2, "I1", 5.0, 3.0, "PD2", None),
                                         (3, "I1", 4.0, 2.5, "PD3", None), (4, "I1", 6.0, 4.0, "PD4", None),
                                         (5, "I2", 8.0, 5.0, None, "B1"))]
    draws = [{"item_stock_out_id": f"D{i}", "id_seq": i, "quantity": q, "status": s, "item_stock_in_id": lot,
              "batch_order_details_id": bd, "sales_details_id": sdid}
             for i, lot, q, s, bd, sdid in ((1, "L1", 4.0, "used", "BD1", None), (2, "L1", 2.0, "pending", None, "SD2"),
                                            (3, "L2", 5.0, "used", "BD1", None), (4, "L3", 5.0, "returned", "BD2", None),
                                            (5, "L5", 3.0, "used", None, "SD1"))]
    return {"catalog_items": items, "staff_users": users, "suppliers": suppliers, "purchase_orders": po,
            "purchase_lines": pl, "batch_orders": bo, "batch_lines": bl, "sale_orders": so, "sale_details": sd,
            "stock_lots": lots, "stock_draws": draws}
