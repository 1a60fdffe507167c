WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
held AS (SELECT id FROM batches WHERE on_hold OR expires_on < DATE '2026-07-01'),
us AS (SELECT item_id, warehouse_id,
              sum(CASE WHEN batch_id IN (SELECT id FROM held) THEN 0 ELSE quantity END) AS q
       FROM ledger GROUP BY 1, 2),
n AS (SELECT p.id AS production_order_id, p.code AS production_order, p.status, p.due_on, p.warehouse_id,
             b.component_id AS item_id, CAST((p.planned_qty - p.completed_qty) * b.quantity AS DECIMAL(14,3)) AS needed
      FROM production_orders p JOIN bom_lines b ON b.parent_id = p.item_id
      WHERE p.status IN ('planned', 'released'))
SELECT n.production_order_id, n.item_id, n.production_order, n.status, n.due_on, i.code AS component, i.uom,
       n.needed, CAST(coalesce(us.q, 0) AS DECIMAL(14,3)) AS available,
       CAST(greatest(n.needed - coalesce(us.q, 0), 0) AS DECIMAL(14,3)) AS short
FROM n JOIN products i ON i.id = n.item_id
LEFT JOIN us ON us.item_id = n.item_id AND us.warehouse_id = n.warehouse_id
ORDER BY due_on, production_order, component
