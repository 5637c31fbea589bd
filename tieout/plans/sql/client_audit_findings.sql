-- uses: leak_types, commission_overpayments, underbilled_contracts, duplicate_invoices
-- uses: silent_churn, attribution_gaps, stalled_deals
SELECT leak_type, impact_class, entity_id, account_id, euro_impact, reason_code
FROM (
    SELECT 'commission_overpayment' AS leak_type, commission_id AS entity_id, *
    FROM commission_overpayments
    JOIN (SELECT opportunity_id, account_id FROM opportunities) USING (opportunity_id)
    UNION ALL BY NAME
    SELECT 'under_billing' AS leak_type, contract_id AS entity_id, * FROM underbilled_contracts
    UNION ALL BY NAME
    SELECT 'duplicate_revenue' AS leak_type, invoice_id AS entity_id, * FROM duplicate_invoices
    UNION ALL BY NAME
    SELECT 'silent_churn' AS leak_type, contract_id AS entity_id, * FROM silent_churn
    UNION ALL BY NAME
    SELECT 'attribution_gap' AS leak_type, opportunity_id AS entity_id, * FROM attribution_gaps
    UNION ALL BY NAME
    SELECT 'stalled_deal' AS leak_type, opportunity_id AS entity_id, * FROM stalled_deals
)
JOIN leak_types USING (leak_type)
