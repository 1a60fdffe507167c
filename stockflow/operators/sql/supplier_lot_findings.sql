SELECT b.id AS batch_id, 'SUPPLIER_LOT' AS rule, i.code || ' ' || b.code AS record
FROM batches b JOIN products i ON i.id = b.item_id
WHERE b.supplier_id IS NOT NULL AND b.supplier_lot = ''
