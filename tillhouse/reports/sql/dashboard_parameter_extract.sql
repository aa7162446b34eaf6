WITH months AS (
    SELECT product_line, unnest([1, 2, 3]) AS month_no, unnest(['Январь', 'Февраль', 'Март']) AS month_label
    FROM (SELECT DISTINCT product_line FROM nds_products WHERE product_line IS NOT NULL)
),
combinations AS (
    SELECT
        *, unnest([1, 2, 3, 4]) AS customer_no, unnest(['Female', 'Female', 'Male', 'Male']) AS gender,
        unnest(['Member', 'Normal', 'Member', 'Normal']) AS customer_type
    FROM months
)
SELECT
    month_no, customer_no, product_line, month_label, gender || ' ' || customer_type AS customer_label,
    count(product_id) AS sale_count, coalesce(sum(total), 0)::DECIMAL(20, 2) AS total_sum,
    count(rating) AS rating_count, coalesce(sum(rating), 0)::DECIMAL(20, 1) AS rating_sum
FROM combinations LEFT JOIN ({{model_rows}}) USING (month_no, gender, customer_type, product_line)
GROUP BY 1, 2, 3, 4, 5
