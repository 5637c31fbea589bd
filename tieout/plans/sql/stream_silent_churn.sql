SELECT
    contract_id,
    contracts.account_id,
    max(period_month) AS last_invoice_month,
    (DATE '2026-05-31' - last_invoice_month)::INTEGER AS days_silent,
    days_silent > 90 AS is_silent,
    if(is_silent, acv, 0) AS euro_impact
FROM contracts
JOIN invoices USING (contract_id)
WHERE status = 'Active' AND end_date > '2026-05-31' AND period_month IS NOT NULL
GROUP BY contract_id, contracts.account_id, acv
