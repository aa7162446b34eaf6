SELECT
    branch, city, date_trunc('hour', sold_at) AS hour_start, count(*) AS invoice_count,
    sum(round(total, 2))::DECIMAL(28, 2) AS total_sum, total_sum::DOUBLE / invoice_count AS mean_bill
FROM (
    SELECT * FROM ({{deliveries_in_utc}})
    WHERE NOT is_void AND invoice_id IS NOT NULL AND sold_at IS NOT NULL AND total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at, delivery_id) = 1
)
GROUP BY 1, 2, 3
