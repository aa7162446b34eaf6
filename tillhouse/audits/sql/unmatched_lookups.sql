WITH looked_up AS (
    SELECT
        invoice_id,
        NOT EXISTS (FROM nds_customers c WHERE c.customer_type = s.customer_type AND c.gender = s.gender)
            AS no_customer,
        NOT EXISTS (FROM nds_products p WHERE p.product_line = s.product_line AND p.unit_price = s.unit_price)
            AS no_product,
        NOT EXISTS (FROM nds_branches b WHERE b.branch_code = s.branch AND b.city = s.city) AS no_branch,
        NOT EXISTS (FROM nds_dates d WHERE d.full_date = s.sale_date) AS no_date,
        EXISTS (FROM nds_products p WHERE p.product_line = s.product_line AND p.unit_price = round(s.unit_price, 2))
            AS rounding_would_match,
        total
    FROM sales_data s
)
SELECT * REPLACE (no_product AND rounding_would_match AS rounding_would_match)
FROM looked_up
WHERE no_customer OR no_product OR no_branch OR no_date
