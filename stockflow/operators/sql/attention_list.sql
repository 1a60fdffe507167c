WITH ledger AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY created_at, id) AS rn FROM stock_moves) WHERE rn = 1),
v AS (SELECT order_id, sum(quantity * unit_price) AS t FROM order_lines GROUP BY 1),
act AS (SELECT record, max(created_at) AS last_note FROM activity GROUP BY 1),
s AS (SELECT o.*, greatest(o.updated_at, coalesce(act.last_note, o.updated_at)) AS last_activity
      FROM trade_orders o LEFT JOIN act ON act.record = o.code),
held AS (SELECT id FROM batches WHERE on_hold OR expires_on < DATE '2026-07-01'),
us AS (SELECT item_id, warehouse_id,
              sum(CASE WHEN batch_id IN (SELECT id FROM held) THEN 0 ELSE quantity END) AS q
       FROM ledger GROUP BY 1, 2),
short_runs AS (
  SELECT DISTINCT p.id FROM production_orders p JOIN bom_lines b ON b.parent_id = p.item_id
  LEFT JOIN us ON us.item_id = b.component_id AND us.warehouse_id = p.warehouse_id
  WHERE p.status IN ('planned', 'released')
    AND CAST((p.planned_qty - p.completed_qty) * b.quantity AS DECIMAL(14,3)) > coalesce(us.q, 0)),
bal AS (SELECT batch_id, warehouse_id, sum(quantity) AS q FROM ledger WHERE batch_id IS NOT NULL GROUP BY 1, 2),
lots AS (SELECT b.code AS batch, i.code AS item, w.code AS warehouse, b.on_hold, b.hold_reason,
                b.expires_on - DATE '2026-07-01' AS days_left
         FROM bal JOIN batches b ON b.id = bal.batch_id JOIN products i ON i.id = b.item_id
         JOIN warehouses w ON w.id = bal.warehouse_id WHERE bal.q > 0)
SELECT 'order' AS record, code,
       concat_ws('; ', CASE WHEN due_on < DATE '2026-07-01' THEN 'overdue' END,
                 CASE WHEN approval = 'pending' THEN 'waiting for approval: ' || approval_note END,
                 CASE WHEN last_activity < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
                      THEN 'quiet over 7 days' END) AS reason
FROM s WHERE kind IN ('sales', 'purchase') AND status IN ('open', 'draft')
  AND (due_on < DATE '2026-07-01' OR approval = 'pending'
       OR last_activity < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY)
UNION ALL
SELECT 'quote', code,
       CASE WHEN valid_until < DATE '2026-07-01' THEN 'expired, still open'
            WHEN valid_until <= DATE '2026-07-01' + INTERVAL 7 DAY
              THEN 'expires ' || strftime(valid_until, '%Y-%m-%d') || ', no reply'
            ELSE 'quiet over 5 days' END
FROM s WHERE kind = 'quote' AND status = 'open'
  AND (last_activity < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 5 DAY
       OR valid_until <= DATE '2026-07-01' + INTERVAL 7 DAY)
UNION ALL
SELECT 'production', p.code,
       concat_ws('; ', CASE WHEN p.due_on < DATE '2026-07-01' THEN 'past due' END,
                 CASE WHEN sr.id IS NOT NULL THEN 'short of components' END)
FROM production_orders p LEFT JOIN short_runs sr ON sr.id = p.id
WHERE p.status IN ('planned', 'released') AND (p.due_on < DATE '2026-07-01' OR sr.id IS NOT NULL)
UNION ALL
SELECT 'batch', batch || ' ' || item || ' ' || warehouse,
       concat_ws('; ', CASE WHEN on_hold THEN 'on hold: ' || hold_reason END,
                 CASE WHEN days_left < 0 THEN 'expired with stock'
                      WHEN days_left <= 30 THEN 'expires in ' || days_left || ' days' END)
FROM lots WHERE on_hold OR days_left <= 30
UNION ALL
SELECT 'invoice', code, 'overdue ' || (DATE '2026-07-01' - due_on) || ' days'
FROM invoices WHERE kind = 'receivable' AND paid < total AND due_on < DATE '2026-07-01'
ORDER BY record, code
