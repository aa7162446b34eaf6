WITH model AS MATERIALIZED (
    SELECT *
    FROM fact_sales
    JOIN dim_customer USING (customer_id)
    JOIN dim_product USING (product_id)
    JOIN dim_branch USING (branch_id)
    JOIN dim_date USING (date_id)
)
{{dashboard_marks}}
