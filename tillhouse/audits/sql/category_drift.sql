WITH counts AS (
    SELECT column_name, date_trunc('month', sale_date)::DATE AS month_start, value, count(*) AS row_count
    FROM sales_data
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (city, customer_type, gender, product_line, payment_method))
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
),
shifted AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM counts),
paired AS (
    SELECT
        coalesce(a.column_name, b.column_name) AS column_name, coalesce(a.month_start, b.month_start) AS month_start,
        coalesce(a.row_count, 0) AS rows_now, coalesce(b.row_count, 0) AS rows_then
    FROM counts a FULL JOIN shifted b
    ON a.column_name = b.column_name AND a.month_start = b.month_start AND a.value IS NOT DISTINCT FROM b.value
),
shares AS (
    SELECT
        *,
        (rows_now + 0.5) / sum(rows_now + 0.5) OVER months AS p,
        (rows_then + 0.5) / sum(rows_then + 0.5) OVER months AS q
    FROM paired
    WINDOW months AS (PARTITION BY column_name, month_start)
)
SELECT
    column_name, month_start, sum(rows_now)::BIGINT AS row_count, sum(rows_then)::BIGINT AS rows_before,
    count(*) FILTER (rows_then = 0) AS new_values, count(*) FILTER (rows_now = 0) AS lost_values,
    sum((p - q) * ln(p / q)) AS stability_index,
    CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'moving' ELSE 'shifted' END
        AS verdict
FROM shares
GROUP BY column_name, month_start
HAVING row_count > 0 AND rows_before > 0
