-- uses: commission_overpayments, attribution_gaps, stalled_deals
SELECT
    * EXCLUDE (rep_name, commission_plan_id, hire_date),
    rank() OVER (PARTITION BY region ORDER BY overpaid_amount DESC) AS overpaid_rank
FROM reps,
LATERAL (
    SELECT count(*), coalesce(sum(amount), 0)::DECIMAL(18, 2)
    FROM opportunities
    WHERE rep_id = reps.rep_id AND is_won <> 0
) AS wins (won_deals, won_amount),
LATERAL (
    SELECT count(*), coalesce(sum(euro_impact), 0)::DECIMAL(18, 2)
    FROM commission_overpayments
    WHERE rep_id = reps.rep_id
) AS overpayments (overpaid_count, overpaid_amount),
LATERAL (
    SELECT count(*), coalesce(sum(euro_impact), 0)::DECIMAL(18, 2)
    FROM attribution_gaps
    WHERE rep_id = reps.rep_id
) AS gaps (gap_count, gap_amount),
LATERAL (
    SELECT count(*), coalesce(sum(euro_impact), 0)::DECIMAL(18, 2)
    FROM stalled_deals
    WHERE rep_id = reps.rep_id
) AS stalls (stalled_count, stalled_amount)
