-- uses: commission_overpayments, underbilled_contracts, silent_churn, duplicate_invoices
-- uses: attribution_gaps, stalled_deals, leak_summary, audit_calibration
-- Each mart with its key column and the lists of its keys and euro amounts; null lists if empty.
SELECT
    'commission_overpayments' AS mart,
    'commission_id' AS key_column,
    list(commission_id) AS keys,
    list(euro_impact) AS euros
FROM commission_overpayments
UNION ALL
SELECT 'underbilled_contracts', 'contract_id', list(contract_id), list(euro_impact)
FROM underbilled_contracts
UNION ALL
SELECT 'silent_churn', 'contract_id', list(contract_id), list(euro_impact) FROM silent_churn
UNION ALL
SELECT 'duplicate_invoices', 'invoice_id', list(invoice_id), list(euro_impact)
FROM duplicate_invoices
UNION ALL
SELECT 'attribution_gaps', 'opportunity_id', list(opportunity_id), list(euro_impact)
FROM attribution_gaps
UNION ALL
SELECT 'stalled_deals', 'opportunity_id', list(opportunity_id), list(euro_impact) FROM stalled_deals
UNION ALL
SELECT 'leak_summary', 'leak_type', list(leak_type), list(euro_impact) FROM leak_summary
UNION ALL
SELECT 'audit_calibration', 'leak_type', list(leak_type), NULL FROM audit_calibration
