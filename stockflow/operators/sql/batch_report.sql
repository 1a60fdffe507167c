WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
bal AS (SELECT batch_id, warehouse_id, sum(quantity) AS q FROM ledger WHERE batch_id IS NOT NULL GROUP BY 1, 2)
SELECT bal.batch_id, bal.warehouse_id, b.code AS batch, i.code AS item, w.code AS warehouse, b.made_on, b.expires_on,
       CAST(b.expires_on - DATE '2026-07-01' AS INTEGER) AS days_left, CAST(bal.q AS DECIMAL(14,3)) AS on_hand,
       b.on_hold, s.code AS supplier, b.supplier_lot, p.code AS production_order
FROM bal JOIN batches b ON b.id = bal.batch_id JOIN products i ON i.id = b.item_id
JOIN warehouses w ON w.id = bal.warehouse_id
LEFT JOIN partners s ON s.id = b.supplier_id LEFT JOIN production_orders p ON p.id = b.production_order_id
WHERE bal.q <> 0
ORDER BY item, expires_on NULLS LAST, batch, warehouse
