-- uses: client_audit_findings
WITH cases AS (
    SELECT impact_class, leak_type, entity_id, sum(euro_impact)::DECIMAL(18, 2) AS euro_impact
    FROM client_audit_findings
    GROUP BY ALL
)
SELECT
    impact_class,
    row_number() OVER largest_first AS case_rank,
    leak_type,
    entity_id,
    euro_impact,
    (sum(euro_impact) OVER largest_first)::DECIMAL(18, 2) AS running_impact,
    (sum(euro_impact) OVER (PARTITION BY impact_class))::DECIMAL(18, 2) AS class_impact
FROM cases
WHERE euro_impact > 0
WINDOW largest_first AS (PARTITION BY impact_class ORDER BY euro_impact DESC, leak_type, entity_id)
QUALIFY running_impact - euro_impact < 0.8 * class_impact::DECIMAL(28, 2)
