SELECT
    product_line, min(customer_id) AS customer_id, sum(total)::DECIMAL(20, 2) AS total_sum,
    (row_number() OVER (ORDER BY product_line NULLS FIRST))::INT AS sort_position
FROM ({{model_rows}})
WHERE gender = 'Male' AND customer_type = 'Normal'
GROUP BY product_line
