SELECT
    min(invoice_id) AS original_invoice_id,
    contract_id,
    period_month,
    amount,
    count(*) - 1 AS copy_count,
    count(DISTINCT invoice_id) - 1 AS rebilled_count,
    (sum(amount) - amount)::DECIMAL(18, 2) AS euro_impact
FROM invoices
GROUP BY contract_id, period_month, amount
HAVING copy_count > 0
