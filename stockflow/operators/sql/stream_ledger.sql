SELECT id, item_id, warehouse_id, batch_id, line_id, production_order_id, kind, quantity, reason, event_key,
       source_event, created_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY received_at, id) AS rn FROM stock_moves
      WHERE quantity <> 0 AND trim(coalesce(reason, '')) <> '')
WHERE rn = 1
