-- uses: commission_variance
SELECT DISTINCT
    * EXCLUDE (opportunity_amount, commission_rate, raw_variance, unexplained_variance),
    -unexplained_variance AS still_owed
FROM commission_variance
WHERE unexplained_variance < -1
