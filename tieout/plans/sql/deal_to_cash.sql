-- uses: billing_position, stage_contracts
SELECT
    opportunity_id,
    amount AS amount_sold,
    count(contract_id) AS contract_count,
    coalesce(sum(terms.acv) FILTER (renewal_of IS NULL), 0)::DECIMAL(18, 2) AS original_acv,
    coalesce(sum(amount_expected), 0)::DECIMAL(18, 2) AS amount_expected,
    coalesce(sum(amount_billed), 0)::DECIMAL(18, 2) AS amount_billed,
    coalesce(sum(approved_reduction), 0)::DECIMAL(18, 2) AS approved_reduction,
    (
        SELECT coalesce(sum(commission_amount), 0)
        FROM (SELECT DISTINCT * FROM commissions)
        WHERE opportunity_id = opportunities.opportunity_id
    )::DECIMAL(18, 2) AS commission_paid,
    CASE
        WHEN count(contract_id) FILTER (renewal_of IS NULL) = 0 THEN 'no_contract'
        WHEN amount IS NULL OR bool_or(renewal_of IS NULL AND terms.acv IS NULL) THEN 'unpriced'
        WHEN abs(original_acv - amount) > 1 THEN 'value_differs'
        ELSE 'matched'
    END AS handover
FROM opportunities
LEFT JOIN stage_contracts AS terms USING (opportunity_id)
LEFT JOIN billing_position USING (contract_id)
WHERE is_won <> 0
GROUP BY opportunity_id, amount
