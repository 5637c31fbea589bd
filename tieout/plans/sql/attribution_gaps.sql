-- uses: stage_opportunities
SELECT
    opportunity_id,
    account_id,
    rep_id,
    lead_id,
    amount AS euro_impact,
    if(
        lead_id IS NULL, 'closed_won_missing_lead_source', 'closed_won_dangling_lead_reference'
    ) AS reason_code
FROM stage_opportunities
ANTI JOIN leads USING (lead_id)
WHERE is_won
