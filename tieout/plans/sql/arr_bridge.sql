-- uses: month_ends
WITH balances AS (
    SELECT
        month_end,
        account_id,
        sum(if(start_date <= earlier AND (end_date <= earlier) IS NOT TRUE, acv, 0)) AS opening,
        sum(if(start_date <= month_end AND (end_date <= month_end) IS NOT TRUE, acv, 0)) AS closing
    FROM (SELECT month_end, month_end - day(month_end)::INTEGER AS earlier FROM month_ends)
    LEFT JOIN contracts ON start_date <= month_end AND acv > 0 AND account_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_end,
    sum(opening)::DECIMAL(18, 2) AS opening_arr,
    sum(if(opening = 0, closing, 0))::DECIMAL(18, 2) AS new_arr,
    sum(if(opening > 0, greatest(closing - opening, 0), 0))::DECIMAL(18, 2) AS expansion_arr,
    sum(if(closing > 0, greatest(opening - closing, 0), 0))::DECIMAL(18, 2) AS contraction_arr,
    sum(if(closing = 0, opening, 0))::DECIMAL(18, 2) AS churned_arr,
    sum(closing)::DECIMAL(18, 2) AS closing_arr
FROM balances
GROUP BY ALL
