SELECT DISTINCT *
FROM invoices
WHERE invoice_id IN (
    SELECT min(invoice_id) FROM invoices GROUP BY contract_id, period_month, amount
)
