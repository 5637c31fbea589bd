-- uses: leak_types, client_audit_findings
SELECT
    leak_type,
    entity_id,
    CASE
        WHEN leak_id IS NULL THEN 'false_positive'
        WHEN reason_code IS NULL THEN 'false_negative'
        ELSE 'true_positive'
    END AS outcome,
    coalesce(findings.euro_impact, scored.euro_impact) AS euro_impact
FROM client_audit_findings AS findings
FULL JOIN (FROM leak_labels SEMI JOIN leak_types USING (leak_type)) AS scored
    USING (leak_type, entity_id)
