WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
held AS (SELECT id FROM batches WHERE on_hold OR expires_on < DATE '2026-07-01'),
mv AS (
  SELECT m.item_id, m.warehouse_id, sum(m.quantity) AS on_hand,
         sum(CASE WHEN m.batch_id IN (SELECT id FROM held) THEN m.quantity ELSE 0 END) AS blocked
  FROM ledger m GROUP BY 1, 2),
so AS (
  SELECT l.item_id, o.warehouse_id, sum(l.quantity - l.completed) AS q
  FROM order_lines l JOIN trade_orders o ON o.id = l.order_id
  WHERE o.kind = 'sales' AND o.status = 'open' GROUP BY 1, 2),
po AS (
  SELECT l.item_id, o.warehouse_id, sum(l.quantity - l.completed) AS q
  FROM order_lines l JOIN trade_orders o ON o.id = l.order_id
  WHERE o.kind = 'purchase' AND o.status = 'open' GROUP BY 1, 2),
cn AS (
  SELECT b.component_id AS item_id, p.warehouse_id,
         sum(CAST((p.planned_qty - p.completed_qty) * b.quantity AS DECIMAL(14,3))) AS q
  FROM production_orders p JOIN bom_lines b ON b.parent_id = p.item_id
  WHERE p.status = 'released' GROUP BY 1, 2),
mo AS (
  SELECT item_id, warehouse_id, sum(planned_qty - completed_qty) AS q
  FROM production_orders WHERE status = 'released' GROUP BY 1, 2),
keys AS (
  SELECT item_id, warehouse_id FROM mv UNION SELECT item_id, warehouse_id FROM so
  UNION SELECT item_id, warehouse_id FROM po UNION SELECT item_id, warehouse_id FROM cn
  UNION SELECT item_id, warehouse_id FROM mo),
r AS (
  SELECT k.item_id, k.warehouse_id, mv.item_id IS NOT NULL AS has_ledger,
         CAST(coalesce(mv.on_hand, 0) AS DECIMAL(14,3)) AS on_hand,
         CAST(coalesce(mv.blocked, 0) AS DECIMAL(14,3)) AS blocked,
         CAST(coalesce(so.q, 0) + coalesce(cn.q, 0) AS DECIMAL(14,3)) AS committed,
         CAST(coalesce(po.q, 0) + coalesce(mo.q, 0) AS DECIMAL(14,3)) AS incoming
  FROM keys k
  LEFT JOIN mv ON mv.item_id = k.item_id AND mv.warehouse_id = k.warehouse_id
  LEFT JOIN so ON so.item_id = k.item_id AND so.warehouse_id = k.warehouse_id
  LEFT JOIN po ON po.item_id = k.item_id AND po.warehouse_id = k.warehouse_id
  LEFT JOIN cn ON cn.item_id = k.item_id AND cn.warehouse_id = k.warehouse_id
  LEFT JOIN mo ON mo.item_id = k.item_id AND mo.warehouse_id = k.warehouse_id)
SELECT item_id, warehouse_id, on_hand, blocked, committed, incoming
FROM r WHERE has_ledger OR committed <> 0 OR incoming <> 0
