SELECT
    product_line, month(full_date)::INT AS month_no,
    avg(rating) AS rating_mean, sum(rating)::DECIMAL(20, 1) AS rating_sum
FROM ({{model_rows}}) model
WHERE model.month_no = 1
GROUP BY 1, 2
