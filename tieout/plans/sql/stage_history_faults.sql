-- uses: stage_history_upsert
WITH stays AS (
    SELECT *, lead(entered_at) OVER timeline AS next_entered_at
    FROM stage_history_upsert
    WINDOW timeline AS (
        PARTITION BY opportunity_id, entered_at IS NULL ORDER BY entered_at, history_id
    )
)
SELECT
    history_id,
    opportunity_id,
    CASE
        WHEN entered_at IS NULL THEN 'no_entry'
        WHEN exited_at < entered_at THEN 'exit_before_entry'
        WHEN exited_at IS NULL AND next_entered_at IS NOT NULL THEN 'left_open'
        WHEN exited_at > next_entered_at THEN 'overlap'
        WHEN exited_at < next_entered_at THEN 'gap'
        WHEN exited_at IS NOT NULL AND next_entered_at IS NULL THEN 'no_current_stay'
    END AS fault,
    entered_at,
    exited_at,
    next_entered_at
FROM stays
WHERE fault IS NOT NULL
