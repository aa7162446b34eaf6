-- The series that the forecast learns from and is tested on.
SELECT product_line, full_date, count(*) AS sale_count
FROM nds_sales JOIN nds_products USING (product_id) JOIN nds_dates USING (date_id)
WHERE product_line IS NOT NULL AND full_date IS NOT NULL
GROUP BY product_line, full_date
