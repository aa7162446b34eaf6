-- The accepted rows of staging with their star ids, null where the key does not fit the star.
SELECT
    *,
    dense_rank() OVER (ORDER BY gender, customer_type) AS customer_id,
    CASE WHEN product_fits THEN dense_rank() OVER (PARTITION BY product_fits ORDER BY product_line, unit_price) END
        AS product_id,
    CASE WHEN branch_fits THEN dense_rank() OVER (PARTITION BY branch_fits ORDER BY branch_code, city) END AS branch_id,
    dense_rank() OVER (ORDER BY full_date) AS date_id
FROM (
    SELECT *, length(product_line) <= 50 AS product_fits, length(branch_code) <= 1 AS branch_fits
    FROM ({{rounded_staging}}) WHERE is_accepted
)
