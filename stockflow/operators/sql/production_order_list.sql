SELECT p.code, i.code AS item, i.name, w.code AS warehouse, p.status, p.due_on, p.planned_qty, p.completed_qty,
       CAST(p.planned_qty - p.completed_qty AS DECIMAL(14,3)) AS remaining, o.code AS for_order,
       CAST(CASE p.status WHEN 'released' THEN 1 WHEN 'planned' THEN 2 ELSE 3 END AS INTEGER) AS rank
FROM production_orders p JOIN products i ON i.id = p.item_id JOIN warehouses w ON w.id = p.warehouse_id
LEFT JOIN trade_orders o ON o.id = p.for_order_id
ORDER BY rank, due_on, code
