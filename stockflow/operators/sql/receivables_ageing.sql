SELECT i.code, c.name AS customer, i.issued_on, i.due_on, i.total, i.paid,
       CAST(i.total - i.paid AS DECIMAL(14,2)) AS outstanding,
       CASE WHEN i.due_on >= DATE '2026-07-01' THEN 'current'
            WHEN DATE '2026-07-01' - i.due_on <= 30 THEN '1-30'
            WHEN DATE '2026-07-01' - i.due_on <= 60 THEN '31-60' ELSE '60+' END AS age,
       i.ledger_ref
FROM invoices i JOIN partners c ON c.id = i.partner_id
WHERE i.kind = 'receivable' AND i.paid < i.total ORDER BY i.due_on, i.code
