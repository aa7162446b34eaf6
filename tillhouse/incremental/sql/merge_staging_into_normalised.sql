WITH accepted AS MATERIALIZED (SELECT * FROM ({{rounded_staging}}) WHERE is_accepted)
SELECT
    invoice_id, 'kept' AS origin, customer_type, gender, product_line, unit_price, branch_code, city, full_date,
    quantity, total, rating
FROM nds_sales
ANTI JOIN accepted USING (invoice_id)
LEFT JOIN nds_customers USING (customer_id)
LEFT JOIN nds_products USING (product_id)
LEFT JOIN nds_branches USING (branch_id)
LEFT JOIN nds_dates USING (date_id)
UNION ALL
SELECT
    invoice_id, if(invoice_id IN (SELECT invoice_id FROM nds_sales), 'updated', 'inserted'), customer_type, gender,
    product_line, unit_price::DECIMAL(10, 2), branch_code, city, full_date,
    quantity, total::DECIMAL(10, 2), rating::DECIMAL(3, 1)
FROM accepted
