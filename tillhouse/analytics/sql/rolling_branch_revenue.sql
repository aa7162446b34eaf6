WITH days AS (
    SELECT branch_id, full_date, sum(total) AS revenue, count(total) AS bills FROM ({{dated_sales}}) GROUP BY ALL
),
calendar AS (
    SELECT branch_id, unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM days GROUP BY branch_id
)
SELECT
    branch_id, full_date, coalesce(revenue, 0)::DECIMAL(20, 2) AS day_total,
    coalesce(sum(revenue) OVER one_week, 0)::DECIMAL(20, 2) AS total_7_days,
    coalesce(sum(revenue) OVER four_weeks, 0)::DECIMAL(20, 2) AS total_28_days,
    total_28_days::DOUBLE / nullif(sum(bills) OVER four_weeks, 0) AS mean_bill_28_days
FROM calendar LEFT JOIN days USING (branch_id, full_date)
WINDOW
    one_week AS (PARTITION BY branch_id ORDER BY full_date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY branch_id ORDER BY full_date ROWS 27 PRECEDING)
