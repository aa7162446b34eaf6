WITH sales_data AS MATERIALIZED ({{load_sales_files}})
SELECT
    invoice_id, customer_id, product_id, branch_id, date_id, customer_type, gender, product_line,
    unit_price::DECIMAL(10, 2) AS unit_price, branch_code, city, full_date, total::DECIMAL(10, 2) AS total
FROM ({{rebuilt_sales}})
WHERE product_fits AND branch_fits
