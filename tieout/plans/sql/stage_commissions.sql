SELECT * REPLACE (nullif(contract_id, '') AS contract_id) FROM commissions
