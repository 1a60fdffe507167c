WITH rv AS (SELECT order_id, CAST(sum((quantity - completed) * unit_price) AS DECIMAL(14,2)) AS rv
            FROM order_lines GROUP BY 1),
oo AS (SELECT o.partner_id, sum(coalesce(rv.rv, 0)) AS q FROM trade_orders o LEFT JOIN rv ON rv.order_id = o.id
       WHERE o.kind = 'sales' AND o.status IN ('open', 'draft') GROUP BY 1),
inv AS (SELECT partner_id, sum(total - paid) AS outstanding,
               max(CASE WHEN paid < total AND due_on < DATE '2026-07-01' THEN DATE '2026-07-01' - due_on END) AS od
        FROM invoices GROUP BY 1),
e AS (SELECT c.id AS partner_id, c.code, c.name, c.credit_limit,
             CAST(coalesce(inv.outstanding, 0) AS DECIMAL(14,2)) AS outstanding,
             CAST(coalesce(oo.q, 0) AS DECIMAL(14,2)) AS open_orders,
             CAST(coalesce(inv.od, 0) AS INTEGER) AS oldest_overdue_days
      FROM partners c LEFT JOIN inv ON inv.partner_id = c.id LEFT JOIN oo ON oo.partner_id = c.id
      WHERE c.kind = 'customer')
SELECT partner_id, code, name, credit_limit, outstanding, open_orders,
       CAST(outstanding + open_orders - credit_limit AS DECIMAL(14,2)) AS over_by, oldest_overdue_days
FROM e WHERE outstanding + open_orders > credit_limit ORDER BY over_by DESC, code
