SELECT last_day(first_day) AS month_end
FROM generate_series(DATE '2024-06-01', DATE '2026-05-01', INTERVAL 1 MONTH) AS months (first_day)
