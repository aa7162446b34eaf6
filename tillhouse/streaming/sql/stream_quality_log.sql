WITH deliveries AS (
    SELECT *, received_at::DATE AS received_day, row_number() OVER (PARTITION BY received_day, invoice_id) AS copy_no
    FROM ({{deliveries_in_utc}})
)
SELECT received_day, check_name, if(row_count > 0, 'FAIL', 'PASS') AS check_result, row_count, rows_checked
FROM (
    SELECT
        received_day, count(*) AS rows_checked,
        unnest(['Check NULL invoice_id', 'Check Duplicate invoice_id', 'Check Negative Total']) AS check_name,
        unnest([count(*) - count(invoice_id), count(*) FILTER (copy_no = 2), count(*) FILTER (total < 0)]) AS row_count
    FROM deliveries
    GROUP BY received_day
)
