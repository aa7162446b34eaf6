WITH maps AS MATERIALIZED (SELECT * FROM ({{star_key_maps}}) WHERE star_id IS NOT NULL),
facts AS (
    SELECT DISTINCT
        invoice_id, c.star_id AS customer_id, p.star_id AS product_id, b.star_id AS branch_id, d.star_id AS date_id,
        sale_time, quantity, total, tax_5_percent, gross_income, cogs, rating, payment_method
    FROM nds_sales s
    JOIN maps c ON c.dimension = 'customer' AND c.nds_id = s.customer_id
    JOIN maps p ON p.dimension = 'product' AND p.nds_id = s.product_id
    JOIN maps b ON b.dimension = 'branch' AND b.nds_id = s.branch_id
    JOIN maps d ON d.dimension = 'date' AND d.nds_id = s.date_id
    WHERE invoice_id IS NOT NULL
)
SELECT * FROM facts QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1
