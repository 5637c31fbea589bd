-- uses: current_stage
SELECT opportunity_id, account_id, rep_id, current_stage.stage, days_in_stage, amount AS euro_impact
FROM current_stage
JOIN opportunities USING (opportunity_id)
WHERE is_closed = 0 AND current_stage.stage NOT IN ('Closed Won', 'Closed Lost')
