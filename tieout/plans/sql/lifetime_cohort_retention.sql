-- uses: renewal_chains, stage_contracts
WITH anniversaries AS (
    SELECT
        contract_id AS root_contract_id,
        start_date AS began,
        acv AS first_acv,
        unnest(
            range(1, date_diff('month', start_date, DATE '2026-05-31') // 12 + 1)
        )::INTEGER AS age
    FROM stage_contracts
    WHERE renewal_of IS NULL AND acv IS NOT NULL
),
valued AS (
    SELECT
        anniversaries.*,
        sum(acv) FILTER (
            start_date <= began + to_years(age) AND (end_date <= began + to_years(age)) IS NOT TRUE
        ) AS kept
    FROM anniversaries
    JOIN renewal_chains USING (root_contract_id)
    JOIN contracts USING (contract_id)
    GROUP BY ALL
)
SELECT
    strftime(began, '%Y-%m') AS cohort_month,
    age AS years_since_start,
    count(*) AS cohort_n,
    sum(first_acv)::DECIMAL(18, 2) AS original_acv,
    coalesce(sum(kept), 0)::DECIMAL(18, 2) AS retained_acv,
    (
        retained_acv * 2000000::HUGEINT + sign(retained_acv) * abs(original_acv) * 100::HUGEINT
    )::HUGEINT // nullif(original_acv * 200::HUGEINT, 0)::HUGEINT / 10000 AS nrr
FROM valued
GROUP BY 1, 2
