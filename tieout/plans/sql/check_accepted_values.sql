SELECT
    'accounts' AS table_name, 'segment' AS column_name, account_id AS row_id, segment AS bad_value
FROM accounts
WHERE segment NOT IN ('SMB', 'Mid-Market', 'Enterprise')
UNION ALL
SELECT 'leads', 'status', lead_id, status
FROM leads
WHERE status NOT IN ('Converted', 'Open', 'Disqualified')
UNION ALL
SELECT 'opportunities', 'stage', opportunity_id, stage
FROM opportunities
WHERE stage NOT IN (
    'Prospecting', 'Qualification', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost'
)
UNION ALL
SELECT 'contracts', 'status', contract_id, status
FROM contracts
WHERE status NOT IN ('Active', 'Churned', 'Renewed')
