-- uses: audit_build
SELECT
    leak_type,
    planted,
    leak_count AS detected,
    planted = leak_count AS counts_match,
    coalesce(euro_impact, 0) AS euros_detected,
    (
        SELECT count(*) FROM (FROM commission_adjustments UNION ALL FROM billing_adjustments)
    ) AS approved_exceptions,
    bool_and(planted = leak_count) OVER () AS all_match
FROM audit_build,
LATERAL (SELECT count(*) AS planted FROM leak_labels WHERE leak_type = audit_build.leak_type)
