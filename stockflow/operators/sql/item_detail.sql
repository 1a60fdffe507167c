WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
held AS (SELECT id FROM batches WHERE on_hold OR expires_on < DATE '2026-07-01'),
mv AS (SELECT item_id, warehouse_id, sum(quantity) AS on_hand,
              sum(CASE WHEN batch_id IN (SELECT id FROM held) THEN quantity ELSE 0 END) AS blocked
       FROM ledger GROUP BY 1, 2),
cm AS (SELECT item_id, warehouse_id, sum(q) AS q FROM (
         SELECT l.item_id, o.warehouse_id, l.quantity - l.completed AS q FROM order_lines l JOIN trade_orders o ON o.id = l.order_id
         WHERE o.kind = 'sales' AND o.status = 'open'
         UNION ALL
         SELECT b.component_id, p.warehouse_id, CAST((p.planned_qty - p.completed_qty) * b.quantity AS DECIMAL(14,3))
         FROM production_orders p JOIN bom_lines b ON b.parent_id = p.item_id WHERE p.status = 'released') GROUP BY 1, 2),
ic AS (SELECT item_id, warehouse_id, sum(q) AS q FROM (
         SELECT l.item_id, o.warehouse_id, l.quantity - l.completed AS q FROM order_lines l JOIN trade_orders o ON o.id = l.order_id
         WHERE o.kind = 'purchase' AND o.status = 'open'
         UNION ALL
         SELECT item_id, warehouse_id, planned_qty - completed_qty FROM production_orders WHERE status = 'released') GROUP BY 1, 2),
st AS (SELECT i.id AS item_id,
              list(struct_pack(warehouse := w.code, on_hand := CAST(coalesce(mv.on_hand, 0) AS DECIMAL(14,3)),
                               blocked := CAST(coalesce(mv.blocked, 0) AS DECIMAL(14,3)),
                               committed := CAST(coalesce(cm.q, 0) AS DECIMAL(14,3)),
                               incoming := CAST(coalesce(ic.q, 0) AS DECIMAL(14,3))) ORDER BY w.code) AS stock
       FROM products i CROSS JOIN warehouses w
       LEFT JOIN mv ON mv.item_id = i.id AND mv.warehouse_id = w.id
       LEFT JOIN cm ON cm.item_id = i.id AND cm.warehouse_id = w.id
       LEFT JOIN ic ON ic.item_id = i.id AND ic.warehouse_id = w.id GROUP BY 1),
bal AS (SELECT batch_id, warehouse_id, sum(quantity) AS q FROM ledger WHERE batch_id IS NOT NULL GROUP BY 1, 2),
bt AS (SELECT b.item_id, list(struct_pack(batch := b.code, warehouse := w.code, on_hand := CAST(bal.q AS DECIMAL(14,3)),
                                       expires_on := b.expires_on) ORDER BY b.expires_on NULLS LAST, b.code, w.code) AS batches
       FROM bal JOIN batches b ON b.id = bal.batch_id JOIN warehouses w ON w.id = bal.warehouse_id
       WHERE bal.q <> 0 GROUP BY 1),
co AS (SELECT b.parent_id AS item_id, list(struct_pack(code := c.code, quantity := b.quantity) ORDER BY c.code) AS components
       FROM bom_lines b JOIN products c ON c.id = b.component_id GROUP BY 1),
wu AS (SELECT b.component_id AS item_id, list(struct_pack(code := p.code, quantity := b.quantity) ORDER BY p.code) AS where_used
       FROM bom_lines b JOIN products p ON p.id = b.parent_id GROUP BY 1)
SELECT i.id AS item_id, i.code, i.name, coalesce(st.stock, []) AS stock, coalesce(bt.batches, []) AS batches,
       coalesce(co.components, []) AS components, coalesce(wu.where_used, []) AS where_used
FROM products i LEFT JOIN st ON st.item_id = i.id LEFT JOIN bt ON bt.item_id = i.id
LEFT JOIN co ON co.item_id = i.id LEFT JOIN wu ON wu.item_id = i.id
