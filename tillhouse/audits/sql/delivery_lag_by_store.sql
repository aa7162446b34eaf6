WITH lags AS (
    SELECT
        branch, city, floor((epoch_us(received_at) - epoch_us(sold_at)) / 1000000) AS seconds,
        greatest(ceil(seconds / 3600), 0)::BIGINT AS hours
    FROM till_feed
    WHERE NOT is_void AND invoice_id IS NOT NULL AND sold_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at, delivery_id) = 1
)
SELECT
    branch, city, count(*) AS invoice_count,
    count(*) FILTER (seconds < 0) AS early_count, count(*) FILTER (seconds > 86400) AS late_count,
    list(hours ORDER BY hours)[(count(*) * 50 + 99) // 100] AS median_hours,
    list(hours ORDER BY hours)[(count(*) * 95 + 99) // 100] AS p95_hours,
    max(hours) AS longest_hours
FROM lags
GROUP BY branch, city
