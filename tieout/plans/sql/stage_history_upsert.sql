SELECT *
FROM opportunity_stage_history
QUALIFY row_number() OVER (
    PARTITION BY history_id
    ORDER BY
        exited_at DESC NULLS LAST,
        entered_at DESC NULLS LAST,
        stage DESC NULLS LAST,
        opportunity_id DESC
) = 1
