WITH sales_data AS MATERIALIZED ({{load_sales_files}}),
sales AS MATERIALIZED ({{rebuilt_sales}})
SELECT
    'sales_data' AS table_name, count(*) AS row_count,
    coalesce(sum(round(total, 2)), 0)::DECIMAL(38, 2) AS total_sum, NULL::BIGINT AS failed_checks
FROM sales_data
UNION ALL SELECT 'nds_customers', count(DISTINCT customer_id), NULL, NULL FROM sales
UNION ALL SELECT 'nds_products', count(DISTINCT (product_line, unit_price)), NULL, NULL FROM sales
UNION ALL SELECT 'nds_branches', count(DISTINCT (branch_code, city)), NULL, NULL FROM sales
UNION ALL SELECT 'nds_dates', count(DISTINCT date_id), NULL, NULL FROM sales
UNION ALL SELECT 'nds_sales', count(*), coalesce(sum(total), 0), NULL FROM sales
UNION ALL SELECT 'data_quality_log', 3, NULL, least(count(*), 1) FROM sales WHERE total < 0
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL, NULL FROM sales
UNION ALL SELECT 'dim_product', count(DISTINCT product_id), NULL, NULL FROM sales
UNION ALL SELECT 'dim_branch', count(DISTINCT branch_id), NULL, NULL FROM sales
UNION ALL SELECT 'dim_date', count(DISTINCT date_id), NULL, NULL FROM sales
UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(total), 0), NULL FROM sales WHERE product_fits AND branch_fits
