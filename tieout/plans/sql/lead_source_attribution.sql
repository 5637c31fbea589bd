WITH sources AS (
    SELECT
        lead_id,
        translate(
            trim(source, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM leads
    WHERE lead_id <> ''
),
channels AS (
    SELECT lead_id, coalesce(min(name) FILTER (name <> ''), 'unknown') AS name
    FROM sources
    GROUP BY 1
)
SELECT
    coalesce(name, 'unattributed') AS channel,
    count(DISTINCT channels.lead_id) AS lead_count,
    count(opportunity_id) AS deal_count,
    count(*) FILTER (is_won <> 0) AS won_deals,
    coalesce(sum(amount) FILTER (is_won <> 0), 0)::DECIMAL(18, 2) AS won_amount
FROM channels
FULL JOIN opportunities ON opportunities.lead_id = channels.lead_id
GROUP BY ALL
