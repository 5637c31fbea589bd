-- Half the divisor is added before a truncating division, so half cents go away from zero.
SELECT
    contract_id,
    account_id,
    unnest(
        generate_series(
            date_trunc('month', start_date), least(end_date, DATE '2026-05-31'), INTERVAL 1 MONTH
        )
    )::DATE AS period_month,
    (((acv * 100::HUGEINT)::HUGEINT + 6 * sign(acv)) // 12 * 0.01)::DECIMAL(18, 2) AS amount_due
FROM contracts
