WITH sources (table_name, dates) AS (
    SELECT 'accounts', list(created_date) FROM accounts
    UNION ALL
    SELECT 'leads', list(created_date) FROM leads
    UNION ALL
    SELECT 'opportunities', list(created_date) FROM opportunities
    UNION ALL
    SELECT 'opportunity_stage_history', list(entered_at) FROM opportunity_stage_history
    UNION ALL
    SELECT 'contracts', list(start_date) FROM contracts
    UNION ALL
    SELECT 'invoices', list(invoice_date) FROM invoices
    UNION ALL
    SELECT 'commissions', list(paid_date) FROM commissions
    UNION ALL
    SELECT 'commission_adjustments', list(approved_date) FROM commission_adjustments
    UNION ALL
    SELECT 'billing_adjustments', list(approved_date) FROM billing_adjustments
)
SELECT
    table_name,
    max(dated) FILTER (dated <= '2026-05-31') AS latest_date,
    (DATE '2026-05-31' - latest_date)::INTEGER AS lag_days,
    count(is_row) AS row_count,
    count(*) FILTER (dated BETWEEN '2026-05-01' AND '2026-05-31') AS recent_rows,
    count(*) FILTER (dated > '2026-05-31') AS future_rows,
    count(is_row) FILTER (dated IS NULL) AS undated_rows
FROM (SELECT table_name FROM sources)
LEFT JOIN (SELECT table_name, unnest(dates) AS dated, true AS is_row FROM sources)
    USING (table_name)
GROUP BY table_name
