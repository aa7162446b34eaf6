-- The select list that numbers the natural keys of the rows it is applied to.
dense_rank() OVER (ORDER BY gender, customer_type) AS customer_id,
dense_rank() OVER (ORDER BY product_line, unit_price) AS product_id,
dense_rank() OVER (ORDER BY branch_code, city) AS branch_id,
dense_rank() OVER (ORDER BY full_date) AS date_id
