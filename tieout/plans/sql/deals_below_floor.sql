SELECT
    opportunity_id,
    reps.rep_id,
    commission_plan_id,
    floor_price,
    amount,
    (floor_price - amount)::DECIMAL(18, 2) AS below_floor_by,
    coalesce(sum(commission_amount), 0)::DECIMAL(18, 2) AS commission_paid
FROM opportunities
JOIN reps USING (rep_id)
JOIN commission_plans USING (commission_plan_id)
LEFT JOIN (SELECT DISTINCT * FROM commissions) USING (opportunity_id)
WHERE is_won <> 0 AND amount < floor_price
GROUP BY ALL
