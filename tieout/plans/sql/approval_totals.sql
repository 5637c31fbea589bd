WITH registers AS (
    SELECT
        'commission' AS register,
        count(*) AS approval_count,
        coalesce(sum(adjustment_amount), 0)::DECIMAL(18, 2) AS approved_amount
    FROM commission_adjustments
    UNION ALL
    SELECT 'billing', count(*), coalesce(sum(adjustment_amount), 0)::DECIMAL(18, 2)
    FROM billing_adjustments
)
FROM registers
UNION ALL
SELECT 'all', sum(approval_count)::BIGINT, NULL FROM registers
