SELECT
    *,
    (row_number() OVER (PARTITION BY product_line ORDER BY rating_sum NULLS FIRST, month_no))::INT AS sort_position
FROM (
    SELECT
        product_line, month(full_date)::INT AS month_no,
        sum(rating)::DECIMAL(20, 1) AS rating_sum, avg(rating) AS rating_mean
    FROM ({{model_rows}})
    WHERE full_date IS NOT NULL
    GROUP BY 1, 2
)
