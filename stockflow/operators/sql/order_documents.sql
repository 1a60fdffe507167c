WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
v AS (SELECT order_id, sum(quantity * unit_price) AS t, sum(quantity * (unit_price - unit_cost)) AS m
      FROM order_lines GROUP BY 1),
mm AS (SELECT o.id AS order_id, CAST(coalesce(v.t, 0) AS DECIMAL(14,2)) AS total,
         CASE WHEN v.t > 0 THEN greatest(-99999.9, least(99999.9, CAST(
           (CASE WHEN v.m < 0 THEN -1 ELSE 1 END)
           * ((2000 * abs(CAST(round(v.m * 10000000) AS HUGEINT)) + CAST(round(v.t * 10000000) AS HUGEINT))
              // (2 * CAST(round(v.t * 10000000) AS HUGEINT))) AS DECIMAL(18,0)) / 10))
         END::DECIMAL(6,1) AS margin_pct
       FROM trade_orders o LEFT JOIN v ON v.order_id = o.id),
docs AS (SELECT * FROM trade_orders WHERE (kind IN ('sales', 'purchase') AND status <> 'cancelled')
                                       OR (kind = 'quote' AND status IN ('draft', 'open'))),
ln AS (SELECT l.order_id, list(struct_pack(line_no := l.line_no, item := i.code, name := i.name, quantity := l.quantity,
                                          unit_price := l.unit_price,
                                          line_amount := CAST(l.quantity * l.unit_price AS DECIMAL(14,2))) ORDER BY l.line_no) AS lines
       FROM order_lines l JOIN products i ON i.id = l.item_id GROUP BY 1),
dq AS (SELECT l.order_id, m.batch_id, CAST(-sum(m.quantity) AS DECIMAL(14,3)) AS q
       FROM ledger m JOIN order_lines l ON l.id = m.line_id
       WHERE m.kind = 'delivery' AND m.batch_id IS NOT NULL GROUP BY 1, 2),
sh AS (SELECT dq.order_id, list(struct_pack(batch := b.code, expires_on := b.expires_on, quantity := dq.q) ORDER BY b.code) AS shipped
       FROM dq JOIN batches b ON b.id = dq.batch_id GROUP BY 1)
SELECT d.id AS order_id, d.code, d.kind, p.name AS partner, d.due_on, 'NZD' AS currency, mm.total AS subtotal,
       coalesce(ln.lines, []) AS lines, CASE WHEN d.kind = 'sales' THEN coalesce(sh.shipped, []) ELSE [] END AS shipped
FROM docs d JOIN partners p ON p.id = d.partner_id JOIN mm ON mm.order_id = d.id
LEFT JOIN ln ON ln.order_id = d.id LEFT JOIN sh ON sh.order_id = d.id
