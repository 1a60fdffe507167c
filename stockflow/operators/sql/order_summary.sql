WITH v AS (
  SELECT order_id,
         sum(quantity * unit_price) AS t, sum(quantity * unit_cost) AS tc,
         sum((quantity - completed) * unit_price) AS rv, sum(completed * unit_price) AS cv,
         sum(completed * (unit_price - unit_cost)) AS cm, sum(quantity * (unit_price - unit_cost)) AS m
  FROM order_lines GROUP BY 1),
pct AS (
  SELECT order_id, CAST(round(m * 10000000) AS HUGEINT) AS n, CAST(round(t * 10000000) AS HUGEINT) AS d FROM v),
act AS (SELECT record, max(created_at) AS last_note FROM activity GROUP BY 1)
SELECT o.id AS order_id,
       CAST(coalesce(v.t, 0) AS DECIMAL(14,2)) AS total,
       CAST(coalesce(v.tc, 0) AS DECIMAL(14,2)) AS total_cost,
       CAST(coalesce(v.rv, 0) AS DECIMAL(14,2)) AS remaining_value,
       CAST(coalesce(v.cv, 0) AS DECIMAL(14,2)) AS completed_value,
       CAST(coalesce(v.cm, 0) AS DECIMAL(14,2)) AS completed_margin,
       CASE WHEN pct.d > 0 THEN greatest(-99999.9, least(99999.9, CAST(
         (CASE WHEN pct.n < 0 THEN -1 ELSE 1 END) * ((2000 * abs(pct.n) + pct.d) // (2 * pct.d)) AS DECIMAL(18,0)) / 10))
       END::DECIMAL(6,1) AS margin_pct,
       greatest(o.updated_at, coalesce(act.last_note, o.updated_at)) AS last_activity
FROM trade_orders o LEFT JOIN v ON v.order_id = o.id LEFT JOIN pct ON pct.order_id = o.id
LEFT JOIN act ON act.record = o.code
