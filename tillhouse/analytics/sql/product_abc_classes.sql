WITH revenues AS (
    SELECT product_id, coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue
    FROM nds_products LEFT JOIN nds_sales USING (product_id)
    GROUP BY product_id
),
ranked AS (
    SELECT
        *, row_number() OVER best_first AS place,
        (sum(greatest(revenue, 0)) OVER best_first - greatest(revenue, 0))::DECIMAL(20, 2) AS revenue_before
    FROM revenues
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT
    *,
    CASE
        WHEN revenue <= 0 THEN 'C'
        WHEN revenue_before < 0.80 * (SELECT sum(revenue) FROM revenues WHERE revenue > 0) THEN 'A'
        WHEN revenue_before < 0.95 * (SELECT sum(revenue) FROM revenues WHERE revenue > 0) THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
