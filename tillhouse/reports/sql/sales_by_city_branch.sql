SELECT
    city, branch_code, sum(total)::DECIMAL(20, 2) AS total_sum,
    CASE WHEN count(DISTINCT total) = 1 THEN any_value(total) END AS single_total
FROM ({{model_rows}})
GROUP BY city, branch_code
