SELECT 'BUYER_DETAILS' AS rule, i.code AS record, c.name AS partner
FROM invoices i JOIN partners c ON c.id = i.partner_id
WHERE i.kind = 'receivable' AND i.total > 1000
  AND coalesce(c.email, '') = '' AND coalesce(c.phone, '') = '' AND coalesce(c.address, '') = ''
  AND coalesce(c.tax_id, '') = ''
