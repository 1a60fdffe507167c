WITH u AS (SELECT partner_id, code, issued_on, due_on, CAST(total - paid AS DECIMAL(14,2)) AS outstanding,
                  CAST(greatest(DATE '2026-07-01' - due_on, 0) AS INTEGER) AS days_overdue
           FROM invoices WHERE kind = 'receivable' AND paid < total)
SELECT p.id AS partner_id, p.code, p.name, DATE '2026-07-01' AS statement_date, p.terms_days, 'NZD' AS currency,
       CAST(sum(u.outstanding) AS DECIMAL(14,2)) AS balance,
       list(struct_pack(code := u.code, issued_on := u.issued_on, due_on := u.due_on, outstanding := u.outstanding,
                        days_overdue := u.days_overdue) ORDER BY u.due_on, u.code) AS invoices
FROM u JOIN partners p ON p.id = u.partner_id
GROUP BY p.id, p.code, p.name, p.terms_days
