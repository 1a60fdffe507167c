WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1)
SELECT r.id AS root_batch_id, m.batch_id, i.code AS item, CAST(-sum(m.quantity) AS DECIMAL(14,3)) AS quantity_used,
       s.name AS supplier, b.supplier_lot
FROM batches r JOIN ledger m ON m.kind = 'issue' AND m.production_order_id = r.production_order_id
JOIN batches b ON b.id = m.batch_id JOIN products i ON i.id = b.item_id LEFT JOIN partners s ON s.id = b.supplier_id
WHERE r.production_order_id IS NOT NULL
GROUP BY r.id, m.batch_id, i.code, s.name, b.supplier_lot
