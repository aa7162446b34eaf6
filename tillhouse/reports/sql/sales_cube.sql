SELECT
    grouping(year_no, city, product_line, payment_method)::INT AS rolled_up,
    year_no, city, product_line, payment_method,
    count(*) AS sale_count, sum(total)::DECIMAL(20, 2) AS total_sum, avg(total) AS mean_bill,
    count(DISTINCT product_id) AS product_count
FROM (SELECT * REPLACE (year(full_date)::INT AS year_no) FROM ({{model_rows}}))
GROUP BY CUBE (year_no, city, product_line, payment_method)
HAVING count(*) > 0
