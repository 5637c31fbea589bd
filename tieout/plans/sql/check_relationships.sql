FROM (
    SELECT 'reps', 'commission_plan_id', 'commission_plans', rep_id, commission_plan_id
    FROM reps ANTI JOIN commission_plans USING (commission_plan_id)
    UNION ALL
    SELECT 'opportunities', 'account_id', 'accounts', opportunity_id, account_id
    FROM opportunities ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'opportunities', 'rep_id', 'reps', opportunity_id, rep_id
    FROM opportunities ANTI JOIN reps USING (rep_id)
    UNION ALL
    SELECT
        'opportunity_stage_history', 'opportunity_id', 'opportunities', history_id, opportunity_id
    FROM opportunity_stage_history ANTI JOIN opportunities USING (opportunity_id)
    UNION ALL
    SELECT 'contracts', 'opportunity_id', 'opportunities', contract_id, opportunity_id
    FROM contracts ANTI JOIN opportunities USING (opportunity_id)
    UNION ALL
    SELECT 'commissions', 'opportunity_id', 'opportunities', commission_id, opportunity_id
    FROM commissions ANTI JOIN opportunities USING (opportunity_id)
    UNION ALL
    SELECT 'invoices', 'contract_id', 'contracts', invoice_id, contract_id
    FROM invoices ANTI JOIN contracts USING (contract_id)
    UNION ALL
    SELECT 'billing_adjustments', 'contract_id', 'contracts', adjustment_id, contract_id
    FROM billing_adjustments ANTI JOIN contracts USING (contract_id)
    UNION ALL
    SELECT 'commission_adjustments', 'commission_id', 'commissions', adjustment_id, commission_id
    FROM commission_adjustments ANTI JOIN commissions USING (commission_id)
) AS orphans (table_name, column_name, parent_table, row_id, missing_key)
WHERE missing_key IS NOT NULL
