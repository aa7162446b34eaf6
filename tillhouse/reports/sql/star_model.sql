SELECT
    invoice_id, customer_id, product_id, branch_id, date_id, sale_time, quantity, total, tax_5_percent,
    gross_income, cogs, rating, payment_method,
    branch_id AS branch_id_dim_branch, branch_code, city,
    customer_id AS customer_id_dim_customer, customer_type, gender,
    date_id AS date_id_dim_date, full_date, day_no, month_no, year_no, weekday,
    product_id AS product_id_dim_product, product_line, unit_price
FROM ({{model_rows}})
