-- uses: commission_variance
SELECT
    * EXCLUDE (opportunity_amount, commission_rate, raw_variance)
    RENAME (unexplained_variance AS euro_impact),
    'paid_above_plan_rate_unapproved' AS reason_code
FROM commission_variance
WHERE unexplained_variance > 1
