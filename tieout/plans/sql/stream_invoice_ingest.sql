SELECT
    coalesce(strftime(period_month, '%Y-%m'), 'unknown') AS billing_month,
    count(*) AS invoice_count,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_invoiced,
    count(*) FILTER (late) AS late_invoices,
    coalesce(sum(amount) FILTER (late), 0)::DECIMAL(18, 2) AS late_amount
FROM (SELECT DISTINCT *, invoice_date > last_day(period_month) AS late FROM invoices)
GROUP BY ALL
