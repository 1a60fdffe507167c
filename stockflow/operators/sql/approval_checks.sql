WITH v AS (SELECT order_id, sum(quantity * unit_price) AS t, sum(quantity * (unit_price - unit_cost)) AS m
           FROM order_lines GROUP BY 1),
mm AS (SELECT o.id AS order_id, o.code, o.partner_id, o.kind, o.status,
         CASE WHEN v.t > 0 THEN greatest(-99999.9, least(99999.9, CAST(
           (CASE WHEN v.m < 0 THEN -1 ELSE 1 END)
           * ((2000 * abs(CAST(round(v.m * 10000000) AS HUGEINT)) + CAST(round(v.t * 10000000) AS HUGEINT))
              // (2 * CAST(round(v.t * 10000000) AS HUGEINT))) AS DECIMAL(18,0)) / 10))
         END::DECIMAL(6,1) AS margin_pct
       FROM trade_orders o LEFT JOIN v ON v.order_id = o.id),
rv AS (SELECT order_id, CAST(sum((quantity - completed) * unit_price) AS DECIMAL(14,2)) AS rv FROM order_lines GROUP BY 1),
oo AS (SELECT o.partner_id, sum(coalesce(rv.rv, 0)) AS q FROM trade_orders o LEFT JOIN rv ON rv.order_id = o.id
       WHERE o.kind = 'sales' AND o.status IN ('open', 'draft') GROUP BY 1),
inv AS (SELECT partner_id, sum(total - paid) AS q FROM invoices GROUP BY 1),
ex AS (SELECT c.id AS partner_id, coalesce(inv.q, 0) + coalesce(oo.q, 0) - c.credit_limit AS over
       FROM partners c LEFT JOIN inv ON inv.partner_id = c.id LEFT JOIN oo ON oo.partner_id = c.id
       WHERE c.kind = 'customer'),
r AS (SELECT mm.code,
             concat_ws('; ', CASE WHEN mm.margin_pct < 25 THEN 'margin ' || CAST(mm.margin_pct AS VARCHAR) || '% below 25%' END,
                       CASE WHEN ex.over > 0.005 THEN 'over credit limit by ' || CAST(CAST(ex.over AS DECIMAL(14,2)) AS VARCHAR) END) AS reasons
      FROM mm LEFT JOIN ex ON ex.partner_id = mm.partner_id WHERE mm.kind = 'sales' AND mm.status = 'draft')
SELECT code, reasons, reasons <> '' AS needs_approval FROM r
