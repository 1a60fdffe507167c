SELECT id, code, name, email, phone, lead_days, terms_days
FROM partners WHERE kind = 'supplier' AND active ORDER BY code
