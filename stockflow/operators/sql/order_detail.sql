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
ln AS (SELECT l.order_id, list(struct_pack(line_no := l.line_no, item := i.code, quantity := l.quantity,
                                          completed := l.completed, unit_price := l.unit_price) ORDER BY l.line_no) AS lines
       FROM order_lines l JOIN products i ON i.id = l.item_id GROUP BY 1),
dq AS (SELECT l.order_id, m.batch_id, CAST(-sum(m.quantity) AS DECIMAL(14,3)) AS q
       FROM ledger m JOIN order_lines l ON l.id = m.line_id
       WHERE m.kind = 'delivery' AND m.batch_id IS NOT NULL GROUP BY 1, 2),
dl AS (SELECT dq.order_id, list(struct_pack(item := i.code, batch := b.code, quantity := dq.q) ORDER BY i.code, b.code) AS deliveries
       FROM dq JOIN batches b ON b.id = dq.batch_id JOIN products i ON i.id = b.item_id GROUP BY 1),
nt AS (SELECT o.id AS order_id, list(struct_pack(created_at := a.created_at, note := a.note) ORDER BY a.created_at, a.note) AS notes
       FROM activity a JOIN trade_orders o ON o.code = a.record GROUP BY 1)
SELECT o.id AS order_id, o.code, o.kind, o.status, p.name AS partner, mm.total, mm.margin_pct,
       coalesce(ln.lines, []) AS lines, coalesce(dl.deliveries, []) AS deliveries, coalesce(nt.notes, []) AS notes
FROM trade_orders o JOIN partners p ON p.id = o.partner_id JOIN mm ON mm.order_id = o.id
LEFT JOIN ln ON ln.order_id = o.id LEFT JOIN dl ON dl.order_id = o.id LEFT JOIN nt ON nt.order_id = o.id
