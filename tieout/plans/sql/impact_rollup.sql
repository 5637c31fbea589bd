-- uses: client_audit_findings
WITH leaks AS (
    SELECT 'findings' AS origin, leak_type, impact_class, euro_impact FROM client_audit_findings
    UNION ALL
    SELECT 'labels', leak_type, coalesce(impact_class, 'unknown'), euro_impact FROM leak_labels
),
grouped AS (
    SELECT origin, 'leak_type' AS breakdown, leak_type AS group_name, leak_type, euro_impact
    FROM leaks
    UNION ALL
    SELECT origin, 'impact_class', impact_class, leak_type, euro_impact FROM leaks
    UNION ALL
    SELECT origin, 'total', 'all', leak_type, euro_impact
    FROM (VALUES ('findings'), ('labels')) AS origins (origin)
    LEFT JOIN leaks USING (origin)
)
SELECT
    origin,
    breakdown,
    group_name,
    count(leak_type) AS leak_count,
    coalesce(sum(euro_impact), 0)::DECIMAL(18, 2) AS euro_impact
FROM grouped
GROUP BY ALL
