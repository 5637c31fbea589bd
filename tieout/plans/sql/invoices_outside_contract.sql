SELECT DISTINCT invoice_id, fault, contract_id, period_month, amount, status AS contract_status
FROM invoices
JOIN contracts USING (contract_id),
LATERAL (
    VALUES
        ('before_start', last_day(period_month) < last_day(start_date)),
        ('after_end', last_day(period_month) > last_day(end_date)),
        ('other_account', invoices.account_id <> contracts.account_id)
) AS rules (fault, applies)
WHERE applies
