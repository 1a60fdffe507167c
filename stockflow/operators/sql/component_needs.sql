SELECT p.id AS production_order_id, b.component_id AS item_id, p.warehouse_id, p.status, p.due_on,
       CAST((p.planned_qty - p.completed_qty) * b.quantity AS DECIMAL(14,3)) AS remaining
FROM production_orders p JOIN bom_lines b ON b.parent_id = p.item_id
WHERE p.status IN ('planned', 'released')
