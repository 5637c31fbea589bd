-- uses: stage_history_upsert, month_ends
WITH standing AS (
    SELECT DISTINCT ON (month_end, opportunity_id) *, month_end - entered_at > 100 AS stalled
    FROM month_ends
    JOIN stage_history_upsert ON entered_at <= month_end
    ORDER BY entered_at DESC, history_id DESC
)
SELECT
    month_end,
    standing.stage,
    count(*) AS open_deals,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS open_amount,
    count(*) FILTER (stalled) AS stalled_deals,
    coalesce(sum(amount) FILTER (stalled), 0)::DECIMAL(18, 2) AS stalled_amount
FROM standing
JOIN opportunities USING (opportunity_id)
WHERE (exited_at <= month_end) IS NOT TRUE AND standing.stage NOT IN ('Closed Won', 'Closed Lost')
GROUP BY ALL
