-- uses: billing_position
SELECT
    contract_id,
    account_id,
    amount_expected,
    amount_billed,
    approved_reduction,
    (amount_expected - amount_billed - approved_reduction)::DECIMAL(18, 2) AS euro_impact,
    last_invoice_month,
    'contract_invoice_amount_mismatch' AS reason_code
FROM billing_position
WHERE euro_impact > 1
    AND (status <> 'Active' OR end_date <= '2026-05-31' OR last_invoice_month >= '2026-03-02')
