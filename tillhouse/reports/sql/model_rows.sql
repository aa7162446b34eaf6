-- The sales that all four dimensions know, with their attributes.
SELECT *
FROM nds_sales
JOIN nds_customers USING (customer_id)
JOIN nds_products USING (product_id)
JOIN nds_branches USING (branch_id)
JOIN nds_dates USING (date_id)
