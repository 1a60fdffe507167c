SELECT 'PPSR_REGISTRATION' AS rule, code AS record, name AS partner FROM partners
WHERE kind = 'customer' AND active AND credit_limit > 0 AND terms_days > 0 AND ppsr_ref = ''
