WITH entries AS (
    SELECT *, count(*) AS row_count
    FROM (
        SELECT
            'commission' AS register,
            * RENAME (commission_id AS entity_id),
            commission_id IN (SELECT commission_id FROM commissions) AS is_known
        FROM commission_adjustments
        UNION ALL
        SELECT 'billing', *, contract_id IN (SELECT contract_id FROM contracts)
        FROM billing_adjustments
    )
    GROUP BY ALL
)
SELECT register, adjustment_id, entity_id, fault, row_count, adjustment_amount
FROM (
    SELECT *, count(adjustment_id) OVER (PARTITION BY register, adjustment_id) AS uses FROM entries
),
LATERAL (
    VALUES
        ('repeated', row_count > 1),
        ('reused_id', uses > 1),
        ('unsigned', approved_by IS NULL OR replace(approved_by, ' ', '') = ''),
        ('undated', approved_date IS NULL),
        ('after_audit', approved_date > '2026-05-31'),
        ('no_entity', is_known IS NOT TRUE)
) AS rules (fault, applies)
WHERE applies
