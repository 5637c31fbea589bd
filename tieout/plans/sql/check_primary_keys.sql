SELECT
    table_name,
    if(key_value IS NULL, 'not_null', 'unique') AS check_kind,
    key_value,
    row_count,
    version_count
FROM (
    SELECT 'commission_plans', commission_plan_id, count(*), count(DISTINCT whole_row)
    FROM commission_plans AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'reps', rep_id, count(*), count(DISTINCT whole_row)
    FROM reps AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'accounts', account_id, count(*), count(DISTINCT whole_row)
    FROM accounts AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'leads', lead_id, count(*), count(DISTINCT whole_row)
    FROM leads AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'opportunities', opportunity_id, count(*), count(DISTINCT whole_row)
    FROM opportunities AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'opportunity_stage_history', history_id, count(*), count(DISTINCT whole_row)
    FROM opportunity_stage_history AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'contracts', contract_id, count(*), count(DISTINCT whole_row)
    FROM contracts AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'invoices', invoice_id, count(*), count(DISTINCT whole_row)
    FROM invoices AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'commissions', commission_id, count(*), count(DISTINCT whole_row)
    FROM commissions AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'commission_adjustments', adjustment_id, count(*), count(DISTINCT whole_row)
    FROM commission_adjustments AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'billing_adjustments', adjustment_id, count(*), count(DISTINCT whole_row)
    FROM billing_adjustments AS whole_row GROUP BY ALL
) AS keys (table_name, key_value, row_count, version_count)
WHERE key_value IS NULL OR row_count > 1
