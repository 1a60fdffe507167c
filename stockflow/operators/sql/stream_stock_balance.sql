WITH first_seen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY received_at, id) AS rn FROM stock_moves)
  WHERE rn = 1)
SELECT item_id, warehouse_id, CAST(sum(quantity) AS DECIMAL(18,3)) AS on_hand, count(*) AS moves,
       max(created_at) AS last_created_at
FROM first_seen GROUP BY 1, 2
