-- uses: stage_contracts
-- Families grow down from their roots, so a contract on or behind a loop is never reached.
WITH RECURSIVE families AS (
    SELECT
        contract_id,
        if(renewal_of IS NULL, 'complete', 'broken') AS state,
        contract_id AS root_contract_id,
        0 AS depth
    FROM stage_contracts
    WHERE renewal_of IS NULL OR renewal_of NOT IN (SELECT contract_id FROM contracts)
    UNION ALL
    SELECT renewal.contract_id, state, root_contract_id, depth + 1
    FROM families
    JOIN stage_contracts AS renewal ON renewal.renewal_of = families.contract_id
)
SELECT
    contract_id,
    coalesce(state, 'loop') AS chain_state,
    root_contract_id,
    depth,
    nullif(count(depth) OVER (PARTITION BY root_contract_id), 0) AS family_size
FROM contracts
LEFT JOIN families USING (contract_id)
