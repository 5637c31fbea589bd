-- uses: matched_findings
SELECT
    leak_type,
    entity_id,
    outcome AS mismatch,
    count(*) AS row_count,
    sum(euro_impact)::DECIMAL(18, 2) AS euro_impact
FROM matched_findings
WHERE outcome <> 'true_positive'
GROUP BY ALL
