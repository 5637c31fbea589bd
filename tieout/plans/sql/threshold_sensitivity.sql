-- uses: leak_types, commission_variance, billing_position, waiting_deals
-- uses: duplicate_invoices, attribution_gaps
WITH scenarios AS (
    SELECT
        *,
        if(parameter = 'stall_days', setting, 100) AS stall_days,
        DATE '2026-05-31' - if(parameter = 'churn_days', setting, 90) AS cutoff,
        if(parameter = 'tolerance', setting, 1) AS tolerance
    FROM (
        SELECT 'stall_days' AS parameter, unnest([30, 60, 100, 150, 300]) AS setting
        UNION ALL
        SELECT 'churn_days', unnest([30, 60, 90, 120, 180])
        UNION ALL
        SELECT 'tolerance', unnest([0, 1, 10, 100, 1000])
    )
),
positions AS (
    SELECT
        *,
        amount_expected - amount_billed - approved_reduction AS gap,
        status = 'Active' AND end_date > '2026-05-31' AND last_invoice_month < cutoff AS silent
    FROM scenarios, billing_position
),
flagged AS (
    SELECT parameter, setting, 'under_billing' AS leak_type, gap AS euros
    FROM positions
    WHERE gap > tolerance AND NOT silent
    UNION ALL
    SELECT parameter, setting, 'silent_churn', acv FROM positions WHERE silent
    UNION ALL
    SELECT parameter, setting, 'commission_overpayment', unexplained_variance
    FROM scenarios
    JOIN commission_variance ON unexplained_variance > tolerance
    UNION ALL
    SELECT parameter, setting, 'stalled_deal', euro_impact
    FROM scenarios
    JOIN waiting_deals ON days_in_stage > stall_days
    UNION ALL
    SELECT parameter, setting, 'duplicate_revenue', euro_impact FROM scenarios, duplicate_invoices
    UNION ALL
    SELECT parameter, setting, 'attribution_gap', euro_impact FROM scenarios, attribution_gaps
)
SELECT
    parameter,
    setting,
    leak_type,
    count(flagged.leak_type) AS leak_count,
    sum(euros)::DECIMAL(18, 2) AS euro_impact
FROM (FROM scenarios, leak_types)
LEFT JOIN flagged USING (parameter, setting, leak_type)
GROUP BY ALL
