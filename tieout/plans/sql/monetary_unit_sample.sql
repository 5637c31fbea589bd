-- Both sides of the comparison are multiplied by 2,000, which makes every point a whole cent.
WITH laid_out AS (
    SELECT *, sum(amount) OVER (ORDER BY invoice_id) AS running, sum(amount) OVER () AS whole
    FROM (SELECT DISTINCT invoice_id, contract_id, amount FROM invoices WHERE amount > 0)
),
points AS (
    SELECT (2 * i - 1) * (SELECT max(whole) FROM laid_out) AS point
    FROM range(1, 1001) AS numbers (i)
)
SELECT
    invoice_id,
    contract_id,
    amount,
    running::DECIMAL(18, 2) AS running_amount,
    count(*)::INTEGER AS hit_count
FROM laid_out
JOIN points ON point > (running - amount) * 2000 AND point <= running * 2000
GROUP BY ALL
