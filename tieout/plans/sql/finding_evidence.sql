-- uses: client_audit_findings
WITH cases AS (SELECT DISTINCT leak_type, entity_id FROM client_audit_findings),
payouts AS (
    SELECT DISTINCT leak_type, entity_id, opportunity_id, rep_id, commission_plan_id
    FROM cases JOIN commissions ON entity_id = commission_id JOIN reps USING (rep_id)
    WHERE leak_type = 'commission_overpayment'
),
billing AS (SELECT * FROM cases WHERE leak_type IN ('under_billing', 'silent_churn')),
copies AS (
    SELECT DISTINCT leak_type, entity_id, unnest([entity_id, original]) AS invoice_id
    FROM cases JOIN (
        SELECT
            invoice_id AS entity_id,
            min(invoice_id) OVER (PARTITION BY contract_id, period_month, amount) AS original
        FROM invoices
    ) USING (entity_id)
    WHERE leak_type = 'duplicate_revenue'
)
SELECT
    leak_type,
    entity_id,
    'commissions' AS source_table,
    commission_id AS source_id,
    commission_amount AS source_amount
FROM payouts JOIN commissions ON entity_id = commission_id
UNION ALL
SELECT leak_type, entity_id, 'opportunities', opportunity_id, amount
FROM payouts JOIN opportunities USING (opportunity_id)
UNION ALL
SELECT leak_type, entity_id, 'reps', rep_id, NULL FROM payouts
UNION ALL
SELECT leak_type, entity_id, 'commission_plans', commission_plan_id, NULL FROM payouts
UNION ALL
SELECT leak_type, entity_id, 'commission_adjustments', adjustment_id, adjustment_amount
FROM payouts JOIN commission_adjustments ON entity_id = commission_id
UNION ALL
SELECT leak_type, entity_id, 'contracts', contract_id, acv
FROM billing JOIN contracts ON entity_id = contract_id
UNION ALL
SELECT leak_type, entity_id, 'invoices', invoice_id, amount
FROM billing JOIN invoices ON entity_id = contract_id
UNION ALL
SELECT leak_type, entity_id, 'billing_adjustments', adjustment_id, adjustment_amount
FROM billing JOIN billing_adjustments ON entity_id = contract_id
UNION ALL
SELECT leak_type, entity_id, 'invoices', invoice_id, amount
FROM copies JOIN invoices USING (invoice_id)
UNION ALL
SELECT leak_type, entity_id, 'opportunities', opportunity_id, amount
FROM cases JOIN opportunities ON entity_id = opportunity_id
WHERE leak_type IN ('attribution_gap', 'stalled_deal')
UNION ALL
SELECT leak_type, entity_id, 'opportunity_stage_history', history_id, NULL
FROM cases JOIN opportunity_stage_history ON entity_id = opportunity_id
WHERE leak_type = 'stalled_deal'
