WITH members AS MATERIALIZED (SELECT dimension, star_id, min(nds_id) AS nds_id FROM ({{star_key_maps}}) GROUP BY ALL),
model AS MATERIALIZED (
    SELECT
        total, rating, payment_method, gender, customer_type, product_line, branch_code, city, full_date,
        month(full_date) AS month_no
    FROM ({{build_star_schema}}) f
    JOIN members c ON c.dimension = 'customer' AND c.star_id = f.customer_id
    JOIN members p ON p.dimension = 'product' AND p.star_id = f.product_id
    JOIN members b ON b.dimension = 'branch' AND b.star_id = f.branch_id
    JOIN members d ON d.dimension = 'date' AND d.star_id = f.date_id
    JOIN nds_customers ON nds_customers.customer_id = c.nds_id
    JOIN nds_products ON nds_products.product_id = p.nds_id
    JOIN nds_branches ON nds_branches.branch_id = b.nds_id
    JOIN nds_dates ON nds_dates.date_id = d.nds_id
)
{{dashboard_marks}}
