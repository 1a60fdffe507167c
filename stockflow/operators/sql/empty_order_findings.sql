SELECT 'EMPTY_ORDER' AS rule, o.code AS record FROM trade_orders o
WHERE o.status = 'open' AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.id)
