-- uses: dedup_invoices
SELECT
    * EXCLUDE (invoice_date) RENAME (amount AS euro_impact),
    'duplicate_invoice_same_period_amount' AS reason_code
FROM (FROM invoices EXCEPT ALL FROM dedup_invoices)
