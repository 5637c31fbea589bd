-- uses: month_ends
WITH billed AS (
    SELECT month_end, contract_id, sum(amount) AS billed, max(period_month) AS last_period
    FROM (
        SELECT DISTINCT month_end, contract_id, period_month, amount
        FROM month_ends
        JOIN invoices ON invoice_date <= month_end
    )
    GROUP BY ALL
),
credited AS (
    SELECT month_end, contract_id, sum(adjustment_amount) AS credited
    FROM month_ends
    JOIN billing_adjustments ON approved_date <= month_end
    GROUP BY ALL
),
live AS (
    SELECT
        month_end,
        acv,
        (acv * 100::HUGEINT)::HUGEINT * (date_diff('month', start_date, month_end) + 1) AS cents,
        (cents + 6 * sign(cents)) // 12 * 0.01 - coalesce(billed, 0) - coalesce(credited, 0) AS gap,
        (month_end - last_period > 90) IS TRUE AS stale
    FROM month_ends
    JOIN contracts ON start_date <= month_end AND end_date > month_end
    LEFT JOIN billed USING (month_end, contract_id)
    LEFT JOIN credited USING (month_end, contract_id)
)
SELECT
    month_end AS audit_date,
    count(stale) AS live_count,
    coalesce(sum(acv), 0)::DECIMAL(18, 2) AS live_acv,
    count(*) FILTER (stale) AS stale_count,
    coalesce(sum(acv) FILTER (stale), 0)::DECIMAL(18, 2) AS stale_acv,
    count(*) FILTER (NOT stale AND gap > 1) AS underbilled_count,
    coalesce(sum(gap) FILTER (NOT stale AND gap > 1), 0)::DECIMAL(18, 2) AS underbilled_amount
FROM month_ends
LEFT JOIN live USING (month_end)
GROUP BY ALL
