-- uses: billing_schedule
WITH priced AS (SELECT contract_id FROM contracts WHERE start_date IS NOT NULL AND acv IS NOT NULL),
billed AS (
    SELECT
        contract_id,
        date_trunc('month', period_month)::DATE AS period_month,
        sum(amount) AS amount
    FROM (SELECT DISTINCT contract_id, period_month, amount FROM invoices)
    WHERE period_month IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    contract_id,
    period_month,
    coalesce(due.amount_due, 0) AS amount_due,
    coalesce(billed.amount, 0)::DECIMAL(18, 2) AS amount_billed,
    (coalesce(due.amount_due, 0) - amount_billed)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN due.amount_due IS NULL THEN 'not_due'
        WHEN billed.amount IS NULL THEN 'missing'
        WHEN difference > 0 THEN 'short'
        ELSE 'over'
    END AS outcome
FROM billing_schedule AS due
FULL JOIN billed USING (contract_id, period_month)
WHERE abs(difference) > 1 AND contract_id IN (FROM priced)
