-- uses: billing_position, underbilled_contracts, silent_churn
SELECT
    contract_id,
    account_id,
    CASE
        WHEN gap IS NULL THEN 'unpriced'
        WHEN gap < 0 THEN 'over_billed'
        WHEN last_invoice_month IS NULL THEN 'never_billed'
        ELSE 'undecided'
    END AS blind_spot,
    amount_expected,
    amount_billed,
    approved_reduction,
    gap::DECIMAL(18, 2) AS gap
FROM (SELECT *, amount_expected - amount_billed - approved_reduction AS gap FROM billing_position)
ANTI JOIN underbilled_contracts USING (contract_id)
ANTI JOIN silent_churn USING (contract_id)
WHERE (gap BETWEEN -1 AND 1) IS NOT TRUE
