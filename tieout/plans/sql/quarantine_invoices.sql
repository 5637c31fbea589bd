SELECT
    *,
    CASE
        WHEN coalesce(contract_id, '') = '' THEN 'missing_contract'
        WHEN contract_id NOT IN (SELECT contract_id FROM contracts) THEN 'unknown_contract'
        WHEN period_month IS NULL THEN 'missing_period'
        WHEN day(period_month) > 1 THEN 'mid_month_period'
        WHEN amount IS NULL THEN 'missing_amount'
        WHEN invoice_date IS NULL THEN 'missing_date'
    END AS reason
FROM invoices
WHERE reason IS NOT NULL
