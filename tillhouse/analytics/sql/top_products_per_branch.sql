SELECT
    branch_id, year_no, (row_number() OVER (store ORDER BY revenue DESC, product_id))::INT AS place,
    product_id, product_line, unit_price, revenue,
    CASE WHEN sum(revenue) OVER store > 0 THEN revenue::DOUBLE / (sum(revenue) OVER store)::DOUBLE END AS revenue_share
FROM (
    SELECT
        branch_id, year(full_date)::INT AS year_no, product_id, product_line, unit_price,
        sum(total)::DECIMAL(20, 2) AS revenue
    FROM ({{model_rows}})
    WHERE full_date IS NOT NULL AND total IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
WINDOW store AS (PARTITION BY branch_id, year_no)
QUALIFY place <= 5
