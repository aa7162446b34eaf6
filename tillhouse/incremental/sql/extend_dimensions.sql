WITH stored AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, gender AS first_key, customer_type AS second_key
    FROM nds_customers
    UNION ALL SELECT 'product', product_id, product_line, unit_price::VARCHAR FROM nds_products
    UNION ALL SELECT 'branch', branch_id, branch_code, city FROM nds_branches
    UNION ALL SELECT 'date', date_id, full_date::VARCHAR, NULL FROM nds_dates
),
staged AS ({{rounded_staging}}),
offered AS (
    SELECT 'customer' AS dimension, gender AS first_key, customer_type AS second_key, NULL AS price
    FROM staged WHERE length(customer_type) <= 20
    UNION SELECT 'product', product_line, unit_price::VARCHAR, unit_price FROM staged WHERE abs(unit_price) < 100000000
    UNION SELECT 'branch', branch_code, city, NULL FROM staged WHERE city IS NOT NULL
    UNION SELECT 'date', full_date::VARCHAR, NULL, NULL FROM staged
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT
    dimension,
    (SELECT coalesce(max(member_id), 0) FROM stored s WHERE s.dimension = o.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY first_key, price, second_key),
    first_key, second_key, true
FROM offered o
WHERE first_key IS NOT NULL AND NOT EXISTS (
    FROM stored s
    WHERE s.dimension = o.dimension AND s.first_key = o.first_key AND s.second_key IS NOT DISTINCT FROM o.second_key
)
