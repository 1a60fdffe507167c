WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
held AS (SELECT id FROM batches WHERE on_hold OR expires_on < DATE '2026-07-01'),
us AS (SELECT item_id, warehouse_id,
              sum(CASE WHEN batch_id IN (SELECT id FROM held) THEN 0 ELSE quantity END) AS q
       FROM ledger GROUP BY 1, 2),
runs AS (SELECT * FROM production_orders WHERE status IN ('planned', 'released')),
need AS (SELECT r.id AS run_id, r.warehouse_id, b.component_id, c.code AS component,
                CAST((r.planned_qty - r.completed_qty) * b.quantity AS DECIMAL(14,3)) AS needed
         FROM runs r JOIN bom_lines b ON b.parent_id = r.item_id JOIN products c ON c.id = b.component_id),
comp AS (SELECT n.run_id, list(struct_pack(component := n.component, needed := n.needed,
                                        available := CAST(coalesce(us.q, 0) AS DECIMAL(14,3)),
                                        short := CAST(greatest(n.needed - coalesce(us.q, 0), 0) AS DECIMAL(14,3)))
                             ORDER BY n.component) AS components
         FROM need n LEFT JOIN us ON us.item_id = n.component_id AND us.warehouse_id = n.warehouse_id GROUP BY 1),
bal AS (SELECT batch_id, warehouse_id, sum(quantity) AS q FROM ledger WHERE batch_id IS NOT NULL GROUP BY 1, 2),
lot AS (SELECT n.run_id, list(struct_pack(component := n.component, batch := b.code, on_hand := CAST(bal.q AS DECIMAL(14,3)),
                                       expires_on := b.expires_on) ORDER BY n.component, b.expires_on NULLS LAST, b.code) AS lots
        FROM need n JOIN batches b ON b.item_id = n.component_id
        JOIN bal ON bal.batch_id = b.id AND bal.warehouse_id = n.warehouse_id
        WHERE bal.q > 0 AND NOT b.on_hold AND (b.expires_on IS NULL OR b.expires_on >= DATE '2026-07-01') GROUP BY 1)
SELECT r.id AS production_order_id, r.code, i.code AS item, w.code AS warehouse, r.due_on,
       CAST(r.planned_qty - r.completed_qty AS DECIMAL(14,3)) AS remaining,
       coalesce(comp.components, []) AS components, coalesce(lot.lots, []) AS lots
FROM runs r JOIN products i ON i.id = r.item_id JOIN warehouses w ON w.id = r.warehouse_id
LEFT JOIN comp ON comp.run_id = r.id LEFT JOIN lot ON lot.run_id = r.id
