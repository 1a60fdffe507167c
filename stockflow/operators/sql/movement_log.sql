WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1)
SELECT i.code AS item, w.code AS warehouse, b.code AS batch, m.kind, m.quantity, m.reason, m.event_key, m.created_at
FROM ledger m JOIN products i ON i.id = m.item_id JOIN warehouses w ON w.id = m.warehouse_id
LEFT JOIN batches b ON b.id = m.batch_id
ORDER BY m.created_at, m.event_key
