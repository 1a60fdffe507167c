WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
u AS (SELECT m.batch_id, p.code, CAST(-sum(m.quantity) AS DECIMAL(14,3)) AS q
      FROM ledger m JOIN production_orders p ON p.id = m.production_order_id
      WHERE m.kind = 'issue' AND m.batch_id IS NOT NULL GROUP BY 1, 2),
uses AS (SELECT batch_id, list(struct_pack(production_order := code, quantity := q) ORDER BY code, q) AS uses
         FROM u GROUP BY 1),
c AS (SELECT m.batch_id, pt.code, CAST(-sum(m.quantity) AS DECIMAL(14,3)) AS q
      FROM ledger m JOIN order_lines l ON l.id = m.line_id JOIN trade_orders o ON o.id = l.order_id
      JOIN partners pt ON pt.id = o.partner_id
      WHERE m.kind = 'delivery' AND m.batch_id IS NOT NULL GROUP BY 1, 2),
cust AS (SELECT batch_id, list(struct_pack(customer_code := code, quantity := q) ORDER BY code, q) AS customers
         FROM c GROUP BY 1),
touched AS (SELECT DISTINCT batch_id FROM ledger WHERE kind IN ('issue', 'delivery') AND batch_id IS NOT NULL)
SELECT b.id AS batch_id, b.code AS batch, i.code AS item, b.made_on, b.expires_on, b.supplier_lot,
       coalesce(uses.uses, []) AS uses, coalesce(cust.customers, []) AS customers
FROM touched t JOIN batches b ON b.id = t.batch_id JOIN products i ON i.id = b.item_id
LEFT JOIN uses ON uses.batch_id = b.id LEFT JOIN cust ON cust.batch_id = b.id
