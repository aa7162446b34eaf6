WITH sales AS (
    SELECT DISTINCT branch, city, invoice_id, sold_at FROM ({{deliveries_in_utc}})
    WHERE NOT is_void AND branch IS NOT NULL AND city IS NOT NULL AND invoice_id IS NOT NULL AND sold_at IS NOT NULL
),
pauses AS (
    SELECT
        *,
        sold_at > lag(sold_at) OVER (PARTITION BY branch, city ORDER BY sold_at) + INTERVAL 30 MINUTE AS after_pause
    FROM sales
)
SELECT branch, city, min(sold_at) AS first_sale, max(sold_at) AS last_sale, count(*) AS sale_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY branch, city ORDER BY sold_at) AS spell FROM pauses)
GROUP BY branch, city, spell
