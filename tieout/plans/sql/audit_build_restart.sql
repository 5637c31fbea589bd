-- uses: mart_rows
SELECT mart, coalesce(len(keys), 0) AS row_count, list_sum(euros)::DECIMAL(18, 2) AS euro_impact
FROM mart_rows
