-- Four spellings of each purchase order's code, with the PO- prefix (or its longest typed part) removed.
WITH v AS (
    SELECT purchase_order_id, 'upper' AS variant, 'PO-' || CAST(id_seq AS VARCHAR) AS text FROM purchase_orders
    UNION ALL SELECT purchase_order_id, 'lower', 'po-' || CAST(id_seq AS VARCHAR) FROM purchase_orders
    UNION ALL SELECT purchase_order_id, 'partial', 'P' || CAST(id_seq AS VARCHAR) FROM purchase_orders
    UNION ALL SELECT purchase_order_id, 'other', 'X' || CAST(id_seq AS VARCHAR) FROM purchase_orders
)
SELECT purchase_order_id, variant, text,
       CASE WHEN upper(text) LIKE 'PO-%' THEN substr(text, 4)
            WHEN upper(text) LIKE 'PO%' THEN substr(text, 3)
            WHEN upper(text) LIKE 'P%' THEN substr(text, 2)
            ELSE text END AS stripped
FROM v
