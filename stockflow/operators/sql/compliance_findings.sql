WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
bal AS (SELECT batch_id, warehouse_id, sum(quantity) AS q FROM ledger WHERE batch_id IS NOT NULL GROUP BY 1, 2)
SELECT DISTINCT rule, record FROM (
  SELECT 'RETENTION_POLICY' AS rule, 'business' AS record
  UNION ALL SELECT 'SELLER_TAX_NUMBER', 'business'
  UNION ALL SELECT 'RECALL_PLAN', 'business'
  UNION ALL SELECT 'MOCK_RECALL', 'business'
  UNION ALL SELECT 'BACKUP_REVIEW', 'business'
  UNION ALL
  SELECT 'BUYER_DETAILS', i.code FROM invoices i JOIN partners c ON c.id = i.partner_id
  WHERE i.kind = 'receivable' AND i.total > 1000
    AND coalesce(c.email, '') = '' AND coalesce(c.phone, '') = '' AND coalesce(c.address, '') = ''
    AND coalesce(c.tax_id, '') = ''
  UNION ALL
  SELECT 'PPSR_REGISTRATION', code FROM partners
  WHERE kind = 'customer' AND active AND credit_limit > 0 AND terms_days > 0 AND ppsr_ref = ''
  UNION ALL
  SELECT 'SUPPLIER_LOT', i.code || ' ' || b.code FROM batches b JOIN products i ON i.id = b.item_id
  WHERE b.supplier_id IS NOT NULL AND b.supplier_lot = ''
  UNION ALL
  SELECT 'EXPIRED_STOCK', i.code || ' ' || b.code || ' ' || w.code
  FROM bal JOIN batches b ON b.id = bal.batch_id JOIN products i ON i.id = b.item_id
  JOIN warehouses w ON w.id = bal.warehouse_id
  WHERE bal.q > 0 AND b.expires_on < DATE '2026-07-01' AND NOT b.on_hold
  UNION ALL
  SELECT 'EMPTY_ORDER', o.code FROM trade_orders o
  WHERE o.status = 'open' AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.id))
