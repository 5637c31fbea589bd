SELECT
    opportunity_id,
    rep_id,
    (
        SELECT min(contract_id)
        FROM contracts
        WHERE opportunity_id = opportunities.opportunity_id AND coalesce(renewal_of, '') = ''
    ) AS contract_id,
    (amount::DECIMAL(28, 2) * commission_rate)::DECIMAL(18, 2) AS commission_due,
    close_date + 30 AS due_date
FROM opportunities
JOIN reps USING (rep_id)
JOIN commission_plans USING (commission_plan_id)
WHERE is_won <> 0
