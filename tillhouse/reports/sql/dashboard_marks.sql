-- The marks of all sheets under the default parameters, given the `model`.
SELECT
    'city_payment' AS sheet, city AS first_label, payment_method AS second_label,
    sum(total)::DECIMAL(20, 2) AS measure_sum, NULL::DOUBLE AS measure_mean
FROM model GROUP BY 2, 3
UNION ALL
SELECT 'city_branch', city, branch_code, sum(total)::DECIMAL(20, 2), NULL FROM model GROUP BY 2, 3
UNION ALL
SELECT 'mean_bill', month(full_date)::VARCHAR, day(full_date)::VARCHAR, sum(total)::DECIMAL(20, 2), avg(total)
FROM model GROUP BY 2, 3
UNION ALL
SELECT 'rating', product_line, month(full_date)::VARCHAR, sum(rating)::DECIMAL(20, 2), avg(rating)
FROM model WHERE month_no = 1 GROUP BY 2, 3
UNION ALL
SELECT 'basket', product_line, 'Male Normal', sum(total)::DECIMAL(20, 2), NULL
FROM model WHERE gender = 'Male' AND customer_type = 'Normal' GROUP BY 2
