-- uses: rank_invoices
SELECT
    contract_id,
    count(*) FILTER (rn = 1) AS invoice_count,
    count(*) FILTER (rn > 1) AS duplicate_rows,
    coalesce(sum(amount) FILTER (rn = 1), 0)::DECIMAL(18, 2) AS amount_billed,
    max(period_month) AS last_invoice_month
FROM rank_invoices
WHERE contract_id IS NOT NULL
GROUP BY ALL
