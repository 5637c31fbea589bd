SELECT
    'DL-' || o_orderkey AS opportunity_id,
    'AC-' || o_custkey AS account_id,
    NULL::VARCHAR AS lead_id,
    NULL::VARCHAR AS rep_id,
    o_orderdate::DATE AS created_date,
    if(is_closed, o_orderdate::DATE, NULL) AS close_date,
    stage,
    TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(18, 2)) AS amount,
    is_closed,
    is_won
FROM orders
LEFT JOIN (
    VALUES
        ('F', 'Closed Won', true, true),
        ('P', 'Closed Lost', true, false),
        ('O', 'Prospecting', false, false)
) AS meaning (o_orderstatus, stage, is_closed, is_won) USING (o_orderstatus)
