WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
held AS (SELECT id FROM batches WHERE on_hold OR expires_on < DATE '2026-07-01'),
us AS (SELECT item_id, warehouse_id,
              sum(CASE WHEN batch_id IN (SELECT id FROM held) THEN 0 ELSE quantity END) AS q
       FROM ledger GROUP BY 1, 2)
SELECT l.id AS line_id, o.code, pt.name AS partner, o.due_on, w.code AS warehouse, i.code AS item, l.line_no,
       CAST(l.quantity - l.completed AS DECIMAL(14,3)) AS remaining,
       CAST(coalesce(us.q, 0) AS DECIMAL(14,3)) AS available,
       CAST(greatest(l.quantity - l.completed - coalesce(us.q, 0), 0) AS DECIMAL(14,3)) AS short,
       CASE WHEN o.due_on < DATE '2026-07-01' THEN 'late' ELSE 'due' END AS timing
FROM order_lines l JOIN trade_orders o ON o.id = l.order_id JOIN partners pt ON pt.id = o.partner_id
JOIN warehouses w ON w.id = o.warehouse_id JOIN products i ON i.id = l.item_id
LEFT JOIN us ON us.item_id = l.item_id AND us.warehouse_id = o.warehouse_id
WHERE o.kind = 'sales' AND o.status = 'open' AND l.completed < l.quantity
ORDER BY due_on, code, line_no
