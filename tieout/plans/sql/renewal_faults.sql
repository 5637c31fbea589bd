-- uses: stage_contracts
WITH linked AS (
    SELECT
        own.*,
        (
            SELECT count(*) FROM stage_contracts WHERE renewal_of = own.contract_id
        ) AS successor_count,
        own.renewal_of IS NOT NULL AND earlier.contract_id IS NULL AS dangles,
        (own.start_date - earlier.end_date)::INTEGER AS days,
        own.account_id <> earlier.account_id AS moved
    FROM stage_contracts AS own
    LEFT JOIN contracts AS earlier ON earlier.contract_id = own.renewal_of
)
SELECT contract_id, fault, successor_count, days_apart, acv
FROM linked,
LATERAL (
    VALUES
        ('renewed_without_successor', status = 'Renewed' AND successor_count = 0, NULL),
        ('churned_with_successor', status = 'Churned' AND successor_count > 0, NULL),
        ('several_successors', successor_count > 1, NULL),
        ('unknown_predecessor', dangles, NULL),
        ('gap', days > 0, days),
        ('overlap', days < 0, days),
        ('account_changed', moved, NULL)
) AS rules (fault, applies, days_apart)
WHERE applies
