-- uses: billing_schedule
WITH due AS (
    SELECT
        *,
        period_month = min(period_month) OVER term AS is_first,
        period_month = max(period_month) OVER term AS is_last
    FROM billing_schedule
    WINDOW term AS (PARTITION BY contract_id)
),
unbilled AS (
    SELECT
        *,
        year(period_month) * 12 + month(period_month)
            - row_number() OVER (PARTITION BY contract_id ORDER BY period_month) AS run
    FROM due
    WHERE NOT EXISTS (
        FROM invoices
        WHERE contract_id = due.contract_id AND last_day(period_month) = last_day(due.period_month)
    )
)
SELECT
    contract_id,
    min(period_month) AS first_month,
    max(period_month) AS last_month,
    count(*)::INTEGER AS gap_months,
    (
        ((sum(acv) * 100)::HUGEINT + 6 * sign(sum(acv))) // 12 * 0.01
    )::DECIMAL(18, 2) AS amount_missed,
    CASE
        WHEN bool_or(is_first) AND bool_or(is_last) THEN 'never_billed'
        WHEN bool_or(is_last) THEN 'stopped'
        WHEN bool_or(is_first) THEN 'late_start'
        ELSE 'paused'
    END AS gap_kind
FROM unbilled
JOIN contracts USING (contract_id)
GROUP BY contract_id, run
