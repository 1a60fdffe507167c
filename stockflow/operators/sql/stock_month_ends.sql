WITH ledger AS (SELECT * FROM stock_moves QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) = 1),
moves AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM ledger WHERE created_at < TIMESTAMP '2026-07-01'),
pairs AS (SELECT item_id, warehouse_id, min(month) AS first FROM moves GROUP BY item_id, warehouse_id),
months AS (SELECT item_id, warehouse_id, CAST(unnest(generate_series(first, DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM pairs)
SELECT m.item_id, m.warehouse_id, last_day(m.month) AS month_end, CAST(sum(s.quantity) AS DECIMAL(18,3)) AS on_hand,
       CAST(coalesce(-sum(s.quantity) FILTER (s.month = m.month AND s.kind IN ('issue', 'delivery')), 0) AS DECIMAL(18,3)) AS used,
       CAST(sum(s.quantity) * any_value(p.unit_cost) AS DECIMAL(18,2)) AS value
FROM months m JOIN moves s ON s.item_id = m.item_id AND s.warehouse_id = m.warehouse_id AND s.month <= m.month
LEFT JOIN products p ON p.id = m.item_id
GROUP BY m.item_id, m.warehouse_id, m.month
