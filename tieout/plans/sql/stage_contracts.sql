SELECT * REPLACE (nullif(renewal_of, '') AS renewal_of) FROM contracts
