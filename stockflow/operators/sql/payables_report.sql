SELECT i.code, s.name AS supplier, i.issued_on, i.due_on, i.total, i.paid,
       CAST(i.total - i.paid AS DECIMAL(14,2)) AS outstanding,
       CAST(greatest(DATE '2026-07-01' - i.due_on, 0) AS INTEGER) AS days_overdue, i.ledger_ref
FROM invoices i JOIN partners s ON s.id = i.partner_id
WHERE i.kind = 'payable' AND i.paid < i.total ORDER BY i.due_on, i.code
