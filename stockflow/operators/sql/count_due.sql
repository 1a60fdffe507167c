WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
tot AS (SELECT item_id, sum(quantity) AS q FROM ledger GROUP BY 1)
SELECT i.id AS item_id, i.code, i.name, CAST(tot.q AS DECIMAL(14,3)) AS on_hand, i.last_counted_on,
       coalesce(CAST(DATE '2026-07-01' - i.last_counted_on AS VARCHAR), 'never') AS days_since
FROM products i JOIN tot ON tot.item_id = i.id
WHERE tot.q > 0 AND (i.last_counted_on IS NULL OR i.last_counted_on < DATE '2026-07-01' - INTERVAL 90 DAY)
ORDER BY last_counted_on NULLS FIRST, code
