WITH RECURSIVE ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
bal AS (SELECT item_id, warehouse_id, batch_id, sum(quantity) AS q FROM ledger GROUP BY 1, 2, 3),
lots AS (
  SELECT bal.item_id, bal.warehouse_id, bal.batch_id, bal.q,
         sum(bal.q) OVER (PARTITION BY bal.item_id, bal.warehouse_id
                          ORDER BY b.expires_on NULLS LAST, b.made_on, b.code, b.id) AS s_hi,
         row_number() OVER (PARTITION BY bal.item_id, bal.warehouse_id
                            ORDER BY b.expires_on NULLS LAST, b.made_on, b.code, b.id) AS lot_no
  FROM bal JOIN batches b ON b.id = bal.batch_id AND b.item_id = bal.item_id
  WHERE bal.q > 0 AND NOT b.on_hold AND (b.expires_on IS NULL OR b.expires_on >= DATE '2026-07-01')),
supply AS (
  SELECT p.id AS item_id, k.warehouse_id,
         CASE WHEN p.batch_managed
              THEN coalesce((SELECT sum(l.q) FROM lots l WHERE l.item_id = p.id AND l.warehouse_id = k.warehouse_id), 0)
              ELSE coalesce((SELECT sum(b.q) FROM bal b WHERE b.item_id = p.id AND b.warehouse_id = k.warehouse_id), 0) END AS s,
         p.batch_managed
  FROM products p JOIN (SELECT DISTINCT l.item_id, o.warehouse_id FROM order_lines l JOIN trade_orders o ON o.id = l.order_id) k
    ON k.item_id = p.id),
reqs AS (
  SELECT l.id AS line_id, l.item_id, o.warehouse_id, l.quantity - l.completed AS q,
         row_number() OVER (PARTITION BY l.item_id, o.warehouse_id ORDER BY o.due_on, o.code, l.line_no) AS rn
  FROM order_lines l JOIN trade_orders o ON o.id = l.order_id
  WHERE o.kind = 'sales' AND o.status = 'open' AND l.quantity > l.completed),
adm(item_id, warehouse_id, rn, line_id, q, used, ok) AS (
  SELECT r.item_id, r.warehouse_id, r.rn, r.line_id, r.q,
         CASE WHEN r.q <= s.s THEN r.q ELSE 0 END, r.q <= s.s
  FROM reqs r JOIN supply s ON s.item_id = r.item_id AND s.warehouse_id = r.warehouse_id WHERE r.rn = 1
  UNION ALL
  SELECT r.item_id, r.warehouse_id, r.rn, r.line_id, r.q,
         a.used + CASE WHEN a.used + r.q <= s.s THEN r.q ELSE 0 END, a.used + r.q <= s.s
  FROM adm a JOIN reqs r ON r.item_id = a.item_id AND r.warehouse_id = a.warehouse_id AND r.rn = a.rn + 1
  JOIN supply s ON s.item_id = r.item_id AND s.warehouse_id = r.warehouse_id),
taken AS (
  SELECT a.*, s.batch_managed, a.used AS d_hi, a.used - a.q AS d_lo
  FROM adm a JOIN supply s ON s.item_id = a.item_id AND s.warehouse_id = a.warehouse_id WHERE a.ok),
lot_picks AS (
  SELECT t.line_id, l.batch_id, l.lot_no,
         least(l.s_hi, t.d_hi) - greatest(l.s_hi - l.q, t.d_lo) AS quantity
  FROM taken t JOIN lots l ON l.item_id = t.item_id AND l.warehouse_id = t.warehouse_id
   AND l.s_hi - l.q < t.d_hi AND l.s_hi > t.d_lo
  WHERE t.batch_managed)
SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY lot_no) AS INTEGER) AS pick_no, batch_id,
       CAST(quantity AS DECIMAL(14,3)) AS quantity
FROM lot_picks
UNION ALL
SELECT line_id, 1, NULL, CAST(q AS DECIMAL(14,3)) FROM taken WHERE NOT batch_managed
UNION ALL
SELECT line_id, 0, NULL, CAST(0 AS DECIMAL(14,3)) FROM adm WHERE NOT ok
