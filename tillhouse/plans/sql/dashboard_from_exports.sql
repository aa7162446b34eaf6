WITH sales_data AS MATERIALIZED ({{load_sales_files}}),
model AS MATERIALIZED (
    SELECT *, month(full_date) AS month_no FROM ({{rebuilt_sales}}) WHERE product_fits AND branch_fits
)
{{dashboard_marks}}
