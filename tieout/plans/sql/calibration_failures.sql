-- uses: audit_calibration
FROM audit_calibration WHERE true_positives < greatest(planted, detected)
