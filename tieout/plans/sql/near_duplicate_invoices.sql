-- uses: dedup_invoices
SELECT
    own.invoice_id,
    partner.invoice_id AS matched_invoice_id,
    own.contract_id,
    own.period_month,
    own.amount,
    (own.amount - partner.amount)::DECIMAL(18, 2) AS difference
FROM dedup_invoices AS own
JOIN dedup_invoices AS partner
    ON partner.contract_id = own.contract_id
    AND last_day(partner.period_month) = last_day(own.period_month)
WHERE partner.invoice_id < own.invoice_id AND abs(difference) <= 1
QUALIFY
    row_number() OVER (PARTITION BY own.invoice_id ORDER BY abs(difference), partner.invoice_id) = 1
