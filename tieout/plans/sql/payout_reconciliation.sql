WITH deals AS (
    SELECT
        opportunities.*,
        count(commission_id) AS payout_count,
        coalesce(sum(commission_amount), 0)::DECIMAL(18, 2) AS commission_paid,
        bool_or(payouts.rep_id <> opportunities.rep_id) AS paid_elsewhere
    FROM opportunities
    LEFT JOIN (SELECT DISTINCT * FROM commissions) AS payouts USING (opportunity_id)
    GROUP BY ALL
)
SELECT opportunity_id, fault, rep_id, amount AS deal_amount, payout_count, commission_paid
FROM deals,
LATERAL (
    VALUES
        ('unpaid', is_won <> 0 AND close_date <= '2026-05-01' AND payout_count = 0),
        ('paid_not_won', is_won = 0 AND payout_count > 0),
        ('paid_repeatedly', payout_count > 1),
        ('other_rep', paid_elsewhere)
) AS rules (fault, applies)
WHERE applies
