-- uses: client_audit_findings
SELECT
    account_id,
    account_name,
    segment,
    count(*) AS finding_count,
    count(DISTINCT leak_type) AS leak_type_count,
    sum(
        if(impact_class = 'potentially_recoverable_cash', euros, 0)
    )::DECIMAL(18, 2) AS recoverable_cash,
    sum(if(impact_class = 'overstated_revenue', euros, 0))::DECIMAL(18, 2) AS overstated_revenue,
    sum(if(impact_class = 'revenue_at_risk', euros, 0))::DECIMAL(18, 2) AS revenue_at_risk
FROM (SELECT *, coalesce(euro_impact, 0) AS euros FROM client_audit_findings)
LEFT JOIN accounts USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY ALL
