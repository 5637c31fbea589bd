-- uses: client_audit_findings
SELECT
    impact_class,
    rolled_up::INTEGER AS rolled_up,
    if(rolled_up & 4 > 0, 'all', coalesce(segment, 'unknown')) AS segment,
    if(rolled_up & 2 > 0, 'all', coalesce(industry, 'unknown')) AS industry,
    if(rolled_up & 1 > 0, 'all', coalesce(country, 'unknown')) AS country,
    count(*) AS leak_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(euro_impact), 0)::DECIMAL(18, 2) AS euro_impact
FROM (SELECT *, unnest(range(8)) AS rolled_up FROM client_audit_findings)
LEFT JOIN accounts USING (account_id)
GROUP BY 1, 2, 3, 4, 5
