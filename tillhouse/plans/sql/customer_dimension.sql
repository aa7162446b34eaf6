SELECT
    row_number() OVER (ORDER BY gender, customer_type) AS customer_id,
    customer_type, gender, gender || ' ' || customer_type AS label
FROM (SELECT DISTINCT customer_type, gender FROM sales_data WHERE length(customer_type) <= 20 AND gender IS NOT NULL)
