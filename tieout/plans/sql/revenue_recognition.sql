-- uses: dedup_invoices
WITH issued AS (
    SELECT * FROM dedup_invoices WHERE amount IS NOT NULL AND invoice_date <= '2026-05-31'
),
terms AS (
    SELECT *, least(DATE '2026-05-31', greatest(
        end_date, (SELECT max(invoice_date) FROM issued WHERE contract_id = c.contract_id)
    )) AS last_active
    FROM contracts c
    WHERE acv IS NOT NULL AND term_months > 0 AND end_date > start_date
),
months AS (
    SELECT *, last_day(unnest(generate_series(
        date_trunc('month', start_date), last_active::TIMESTAMP, INTERVAL 1 MONTH
    ))) AS month_end
    FROM terms
),
balances AS (
    SELECT
        contract_id,
        month_end,
        12 * (end_date - start_date) AS whole,
        (acv * 100::HUGEINT)::HUGEINT * term_months
            * (least(month_end + 1, end_date) - start_date) AS part,
        ((2 * part + sign(part) * whole) // (2 * whole) * 0.01)::DECIMAL(18, 2) AS earned,
        (
            SELECT coalesce(sum(amount), 0)
            FROM issued
            WHERE contract_id = months.contract_id AND invoice_date <= month_end
        )::DECIMAL(18, 2) AS billed
    FROM months
)
SELECT
    contract_id,
    month_end,
    (
        earned - lag(earned, 1, 0) OVER (PARTITION BY contract_id ORDER BY month_end)
    )::DECIMAL(18, 2) AS revenue,
    earned AS earned_to_date,
    billed AS billed_to_date,
    greatest(billed - earned, 0)::DECIMAL(18, 2) AS deferred_revenue,
    greatest(earned - billed, 0)::DECIMAL(18, 2) AS unbilled_revenue
FROM balances
