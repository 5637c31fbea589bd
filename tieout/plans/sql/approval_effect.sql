-- uses: commission_variance, billing_position
SELECT
    *,
    CASE
        WHEN net_variance <= 1 THEN 'cleared'
        WHEN naive_variance <= 1 THEN 'raised'
        ELSE 'confirmed'
    END AS outcome
FROM (
    SELECT
        'commission_overpayment',
        commission_id,
        raw_variance,
        approved_adjustment,
        unexplained_variance
    FROM commission_variance
    UNION
    SELECT
        'under_billing',
        contract_id,
        (amount_expected - amount_billed)::DECIMAL(18, 2) AS unbilled,
        approved_reduction,
        (unbilled - approved_reduction)::DECIMAL(18, 2)
    FROM billing_position
    WHERE status <> 'Active' OR end_date <= '2026-05-31' OR last_invoice_month >= '2026-03-02'
) AS variances (leak_type, entity_id, naive_variance, approved_amount, net_variance)
WHERE greatest(naive_variance, net_variance) > 1
