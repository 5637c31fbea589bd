-- uses: attribution_gaps
WITH unclaimed AS (FROM leads ANTI JOIN opportunities USING (lead_id) WHERE lead_id <> '')
SELECT
    opportunity_id,
    deal.account_id,
    amount AS euro_impact,
    unclaimed.lead_id AS proposed_lead_id,
    (deal.created_date - unclaimed.created_date)::INTEGER AS days_before
FROM opportunities AS deal
SEMI JOIN attribution_gaps USING (opportunity_id)
LEFT JOIN unclaimed
    ON unclaimed.account_id = deal.account_id AND unclaimed.created_date <= deal.created_date
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY days_before, proposed_lead_id) = 1
