WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
bal AS (SELECT batch_id, warehouse_id, sum(quantity) AS q FROM ledger WHERE batch_id IS NOT NULL GROUP BY 1, 2)
SELECT bal.batch_id, bal.warehouse_id, 'EXPIRED_STOCK' AS rule, i.code || ' ' || b.code || ' ' || w.code AS record,
       CAST(bal.q AS DECIMAL(14,3)) AS on_hand
FROM bal JOIN batches b ON b.id = bal.batch_id JOIN products i ON i.id = b.item_id
JOIN warehouses w ON w.id = bal.warehouse_id
WHERE bal.q > 0 AND b.expires_on < DATE '2026-07-01' AND NOT b.on_hold
