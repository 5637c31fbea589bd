-- uses: cohort_retention
SELECT
    * EXCLUDE (cohort_n),
    (original_acv - retained_acv)::DECIMAL(18, 2) AS euro_impact,
    'nrr_decay' AS leak_type,
    'revenue_at_risk' AS impact_class
FROM cohort_retention
WHERE original_acv > 0 AND retained_acv < 0.95 * original_acv::DECIMAL(28, 2)
