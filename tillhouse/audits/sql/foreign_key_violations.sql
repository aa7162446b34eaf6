SELECT column_name, missing_id, count(*) AS row_count, sum(total)::DECIMAL(20, 2) AS total_sum
FROM (
    SELECT 'customer_id' AS column_name, customer_id AS missing_id, total
    FROM nds_sales ANTI JOIN nds_customers USING (customer_id)
    UNION ALL SELECT 'product_id', product_id, total FROM nds_sales ANTI JOIN nds_products USING (product_id)
    UNION ALL SELECT 'branch_id', branch_id, total FROM nds_sales ANTI JOIN nds_branches USING (branch_id)
    UNION ALL SELECT 'date_id', date_id, total FROM nds_sales ANTI JOIN nds_dates USING (date_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
