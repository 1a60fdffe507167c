SELECT id, code, name, email, phone, address, tax_id, credit_limit, terms_days, ppsr_ref
FROM partners WHERE kind = 'customer' AND active ORDER BY code
