WITH v AS (
  SELECT order_id, sum(quantity * unit_price) AS t, sum((quantity - completed) * unit_price) AS rv,
         sum(completed * unit_price) AS cv, sum(completed * (unit_price - unit_cost)) AS cm,
         sum(quantity * (unit_price - unit_cost)) AS m
  FROM order_lines GROUP BY 1),
act AS (SELECT record, max(created_at) AS last_note FROM activity GROUP BY 1),
s AS (
  SELECT o.*, pt.name AS partner, pt.code AS partner_code, w.code AS warehouse,
         CAST(coalesce(v.t, 0) AS DECIMAL(14,2)) AS total,
         CAST(coalesce(v.rv, 0) AS DECIMAL(14,2)) AS remaining_value,
         CAST(coalesce(v.cv, 0) AS DECIMAL(14,2)) AS completed_value,
         CAST(coalesce(v.cm, 0) AS DECIMAL(14,2)) AS completed_margin,
         CASE WHEN v.t > 0 THEN greatest(-99999.9, least(99999.9, CAST(
           (CASE WHEN v.m < 0 THEN -1 ELSE 1 END)
           * ((2000 * abs(CAST(round(v.m * 10000000) AS HUGEINT)) + CAST(round(v.t * 10000000) AS HUGEINT))
              // (2 * CAST(round(v.t * 10000000) AS HUGEINT))) AS DECIMAL(18,0)) / 10))
         END::DECIMAL(6,1) AS margin_pct,
         greatest(o.updated_at, coalesce(act.last_note, o.updated_at)) AS last_activity
  FROM trade_orders o JOIN partners pt ON pt.id = o.partner_id JOIN warehouses w ON w.id = o.warehouse_id
  LEFT JOIN v ON v.order_id = o.id LEFT JOIN act ON act.record = o.code)
SELECT code, partner, total, margin_pct, approval_note, due_on FROM s WHERE approval = 'pending' ORDER BY due_on, code
