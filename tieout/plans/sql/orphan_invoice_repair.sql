-- uses: monthly_billing_reconciliation, billing_position, underbilled_contracts, silent_churn
WITH orphans AS (SELECT DISTINCT * FROM invoices ANTI JOIN contracts USING (contract_id)),
loose AS (
    SELECT DISTINCT contract_id, translate(
        trim(contract_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS loose_id
    FROM (SELECT contract_id FROM orphans UNION SELECT contract_id FROM contracts)
),
by_id AS (
    SELECT invoice_id, list(known.contract_id) AS by_id
    FROM orphans
    JOIN loose USING (contract_id)
    JOIN (SELECT * FROM loose SEMI JOIN contracts USING (contract_id)) known USING (loose_id)
    GROUP BY ALL
),
by_schedule AS (
    SELECT invoice_id, list(c.contract_id) AS by_schedule
    FROM orphans o
    JOIN contracts c USING (account_id)
    JOIN monthly_billing_reconciliation m
        ON m.contract_id = c.contract_id AND m.period_month = date_trunc('month', o.period_month)
    WHERE outcome = 'missing' AND abs(amount_due::DECIMAL(20, 2) - amount) <= 1
    GROUP BY ALL
),
proposals AS (
    SELECT
        invoice_id,
        contract_id,
        amount,
        CASE
            WHEN len(coalesce(by_id, by_schedule)) > 1 THEN 'ambiguous'
            WHEN by_id IS NOT NULL THEN 'by_id'
            WHEN by_schedule IS NOT NULL THEN 'by_schedule'
            ELSE 'unmatched'
        END AS outcome,
        if(outcome LIKE 'by%', coalesce(by_id, by_schedule)[1], NULL) AS proposed_contract_id
    FROM orphans LEFT JOIN by_id i USING (invoice_id) LEFT JOIN by_schedule s USING (invoice_id)
),
repaired AS (
    SELECT contract_id, coalesce(sum(amount), 0) AS billed, max(period_month) AS last_month
    FROM (
        SELECT DISTINCT
            coalesce(proposed_contract_id, i.contract_id) AS contract_id, period_month, i.amount
        FROM invoices i LEFT JOIN proposals USING (invoice_id)
    )
    GROUP BY ALL
),
judged AS (
    SELECT
        contract_id,
        status = 'Active' AND end_date > '2026-05-31' AND last_month < '2026-03-02' AS silent,
        amount_expected - billed - approved_reduction > 1 AND NOT silent AS short
    FROM billing_position JOIN repaired USING (contract_id)
),
cleared AS (
    SELECT contract_id FROM underbilled_contracts
    UNION SELECT contract_id FROM silent_churn
    EXCEPT SELECT contract_id FROM judged WHERE silent OR short
)
SELECT *, coalesce(proposed_contract_id IN (FROM cleared), false) AS finding_cleared FROM proposals
