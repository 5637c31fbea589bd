-- uses: waiting_deals
SELECT
    leak_type,
    entity_id,
    account_id,
    breach_date,
    (breach_date - DATE '2026-05-31')::INTEGER AS days_left,
    euro_impact
FROM (
    SELECT 'silent_churn', contract_id, contracts.account_id, max(period_month) + 91 AS breach, acv
    FROM contracts
    JOIN invoices USING (contract_id)
    WHERE status = 'Active'
    GROUP BY ALL
    HAVING breach < max(end_date)
    UNION ALL
    SELECT
        'stalled_deal',
        opportunity_id,
        account_id,
        DATE '2026-05-31' + 101 - max(days_in_stage),
        euro_impact
    FROM waiting_deals
    GROUP BY ALL
) AS breaches (leak_type, entity_id, account_id, breach_date, euro_impact)
WHERE breach_date BETWEEN '2026-06-01' AND '2026-07-15'
