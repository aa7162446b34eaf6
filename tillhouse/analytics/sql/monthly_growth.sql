WITH months AS (
    SELECT
        branch_id, date_trunc('month', full_date)::DATE AS month_start,
        coalesce(sum(total), 0)::DECIMAL(20, 2) AS total_sum
    FROM ({{dated_sales}})
    GROUP BY ALL
)
SELECT
    m.*, last_month.total_sum AS previous_month_total, last_year.total_sum AS previous_year_total,
    CASE WHEN last_year.total_sum > 0 THEN m.total_sum::DOUBLE / last_year.total_sum::DOUBLE END AS year_ratio,
    (sum(m.total_sum) OVER (PARTITION BY m.branch_id, year(m.month_start) ORDER BY m.month_start))::DECIMAL(20, 2)
        AS year_to_date
FROM months m
LEFT JOIN months last_month
    ON last_month.branch_id = m.branch_id AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months last_year
    ON last_year.branch_id = m.branch_id AND last_year.month_start = m.month_start - INTERVAL 1 YEAR
