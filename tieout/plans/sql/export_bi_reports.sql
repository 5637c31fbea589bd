-- uses: leak_summary, audit_calibration, cohort_retention
FROM (
    SELECT
        'leak_summary' AS report,
        leak_type AS row_key,
        COLUMNS('leak_count|euro')::DECIMAL(22, 4)
    FROM leak_summary
) UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (leak_count, euro_impact))
UNION ALL
FROM (
    SELECT 'audit_calibration' AS report, leak_type, COLUMNS(* EXCLUDE (leak_type))::DECIMAL(22, 4)
    FROM audit_calibration
) UNPIVOT INCLUDE NULLS (measure_value FOR measure_name IN (COLUMNS(* EXCLUDE (report, leak_type))))
UNION ALL
FROM (
    SELECT
        'cohort_retention' AS report,
        cohort_month,
        COLUMNS(* EXCLUDE (cohort_month))::DECIMAL(22, 4)
    FROM cohort_retention
) UNPIVOT INCLUDE NULLS (
    measure_value FOR measure_name IN (cohort_n, original_acv, retained_acv, nrr)
)
