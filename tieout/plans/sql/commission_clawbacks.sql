-- uses: dedup_invoices
WITH starts AS (
    SELECT opportunity_id, amount AS amount_sold, date_trunc('month', coalesce(
        (SELECT min(start_date) FROM contracts c WHERE c.opportunity_id = o.opportunity_id),
        close_date
    )) AS opens
    FROM opportunities o
    WHERE amount > 0
),
deals AS (SELECT *, opens + INTERVAL 12 MONTH AS closes FROM starts),
billed AS (
    SELECT opportunity_id, sum(amount) AS billed
    FROM deals JOIN contracts USING (opportunity_id) JOIN dedup_invoices USING (contract_id)
    WHERE period_month >= opens AND period_month < closes
    GROUP BY ALL
),
credited AS (
    SELECT opportunity_id, sum(adjustment_amount) AS credited
    FROM deals JOIN contracts USING (opportunity_id) JOIN billing_adjustments USING (contract_id)
    WHERE start_date >= opens AND start_date < closes
    GROUP BY ALL
),
priced AS (
    SELECT DISTINCT
        commission_id,
        opportunity_id,
        rep_id,
        commission_amount AS commission_paid,
        amount_sold,
        coalesce(billed, 0)::DECIMAL(18, 2) AS first_year_billed,
        coalesce(credited, 0)::DECIMAL(18, 2) AS approved_reduction,
        (commission_amount * 100::HUGEINT)::HUGEINT AS paid,
        (amount_sold * 100::HUGEINT)::HUGEINT AS sold,
        least(sold, sold - ((coalesce(billed, 0) + coalesce(credited, 0)) * 100)::HUGEINT) AS short
    FROM commissions
    JOIN deals USING (opportunity_id)
    LEFT JOIN billed USING (opportunity_id)
    LEFT JOIN credited USING (opportunity_id)
    WHERE commission_amount > 0 AND closes <= DATE '2026-06-01'
)
SELECT
    * EXCLUDE (paid, sold, short),
    ((2 * paid * greatest(short, 0) + sold) // (2 * sold) * 0.01)::DECIMAL(18, 2) AS clawback
FROM priced
WHERE clawback > 1
