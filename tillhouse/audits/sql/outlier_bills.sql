WITH bills AS (
    SELECT invoice_id, product_line, total FROM nds_sales JOIN nds_products USING (product_id) WHERE total > 0
),
quartiles AS (
    SELECT
        product_line AS line,
        list(total ORDER BY total)[(count(*) + 3) // 4] AS lower_quartile,
        list(total ORDER BY total)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM bills
    GROUP BY product_line
)
SELECT * EXCLUDE (line)
FROM bills JOIN quartiles ON product_line IS NOT DISTINCT FROM line
WHERE total > upper_quartile + 3 * (upper_quartile - lower_quartile)
