-- uses: account_leak_exposure, account_groups
SELECT
    coalesce(group_id, account_id) AS group_id,
    count(*) AS leaking_accounts,
    sum(finding_count)::BIGINT AS finding_count,
    sum(recoverable_cash)::DECIMAL(18, 2) AS recoverable_cash,
    sum(overstated_revenue)::DECIMAL(18, 2) AS overstated_revenue,
    sum(revenue_at_risk)::DECIMAL(18, 2) AS revenue_at_risk
FROM account_leak_exposure
LEFT JOIN account_groups USING (account_id)
GROUP BY 1
