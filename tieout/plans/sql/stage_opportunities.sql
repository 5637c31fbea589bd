SELECT
    * REPLACE (nullif(lead_id, '') AS lead_id, is_closed <> 0 AS is_closed, is_won <> 0 AS is_won)
FROM opportunities
