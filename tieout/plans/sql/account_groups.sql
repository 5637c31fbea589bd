-- uses: account_name_keys, stage_contracts
WITH RECURSIVE renewals AS (
    SELECT later.account_id AS one, earlier.account_id AS other
    FROM stage_contracts AS later
    JOIN contracts AS earlier ON earlier.contract_id = later.renewal_of
    WHERE one IN (SELECT account_id FROM accounts) AND other IN (SELECT account_id FROM accounts)
),
links AS (
    SELECT one, other FROM renewals
    UNION
    SELECT other, one FROM renewals
    UNION
    SELECT own.account_id, namesake.account_id
    FROM account_name_keys AS own
    JOIN account_name_keys AS namesake USING (country, name_key)
    WHERE name_key <> ''
),
reachable AS (
    SELECT account_id, account_id AS reached FROM accounts
    UNION
    SELECT account_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    reachable.account_id,
    min(reached) AS group_id,
    count(DISTINCT reached) AS group_size,
    coalesce(sum(acv), 0)::DECIMAL(18, 2) AS group_active_acv
FROM reachable
LEFT JOIN contracts ON contracts.account_id = reached AND status = 'Active'
GROUP BY ALL
