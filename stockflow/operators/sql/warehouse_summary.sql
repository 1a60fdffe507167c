SELECT w.code, w.name,
       CAST((SELECT count(DISTINCT m.item_id) FROM stock_moves m WHERE m.warehouse_id = w.id) AS INTEGER) AS items_held
FROM warehouses w ORDER BY code
