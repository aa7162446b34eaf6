WITH members AS (
    SELECT
        'customer' AS dimension, customer_id AS nds_id, gender IS NOT NULL AND customer_type IS NOT NULL AS fits,
        dense_rank() OVER (PARTITION BY fits ORDER BY gender, customer_type) AS place
    FROM nds_customers
    UNION ALL
    SELECT
        'product', product_id, length(product_line) <= 50 AND unit_price IS NOT NULL AS fits,
        dense_rank() OVER (PARTITION BY fits ORDER BY product_line, unit_price)
    FROM nds_products
    UNION ALL
    SELECT
        'branch', branch_id, length(branch_code) <= 1 AND city IS NOT NULL AS fits,
        dense_rank() OVER (PARTITION BY fits ORDER BY branch_code, city)
    FROM nds_branches
    UNION ALL
    SELECT 'date', date_id, full_date IS NOT NULL AS fits, dense_rank() OVER (PARTITION BY fits ORDER BY full_date)
    FROM nds_dates
)
SELECT dimension, nds_id, CASE WHEN fits THEN place END AS star_id FROM members
