-- uses: commission_overpayments
SELECT DISTINCT * EXCLUDE (commission_expected, reason_code) FROM commission_overpayments
