WITH latest AS (
    SELECT DISTINCT ON (opportunity_id)
        *,
        (DATE '2026-05-31' - entered_at)::INTEGER AS days_in_stage
    FROM opportunity_stage_history
    WHERE entered_at IS NOT NULL
    ORDER BY entered_at DESC, history_id DESC, exited_at DESC NULLS LAST, stage DESC NULLS LAST
)
SELECT opportunity_id, rep_id, latest.stage, entered_at, days_in_stage, amount AS euro_impact
FROM latest
JOIN opportunities USING (opportunity_id)
WHERE is_closed = 0
    AND exited_at IS NULL
    AND latest.stage NOT IN ('Closed Won', 'Closed Lost')
    AND days_in_stage > 100
