-- uses: waiting_deals
SELECT *, 'stage_age_above_threshold' AS reason_code FROM waiting_deals WHERE days_in_stage > 100
