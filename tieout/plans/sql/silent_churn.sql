SELECT
    contract_id,
    contracts.account_id,
    status,
    acv AS euro_impact,
    max(period_month) AS last_invoice_month,
    'active_contract_no_invoice_90d' AS reason_code
FROM contracts
JOIN invoices USING (contract_id)
WHERE status = 'Active' AND end_date > '2026-05-31'
GROUP BY ALL
HAVING last_invoice_month < '2026-03-02'
