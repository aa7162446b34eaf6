WITH latest AS ({{latest_deliveries}})
SELECT *, 'kept' AS origin FROM sales_data ANTI JOIN latest USING (invoice_id)
UNION ALL BY NAME
SELECT
    * EXCLUDE (delivery_id, received_at, is_void, sold_at),
    sold_at::DATE AS sale_date, day(sold_at)::INT AS day_no, month(sold_at)::INT AS month_no,
    year(sold_at)::INT AS year_no, dayname(sold_at) AS weekday, strftime(sold_at, '%H:%M:%S') AS sale_time,
    if(invoice_id IN (SELECT invoice_id FROM sales_data), 'updated', 'inserted') AS origin
FROM latest
WHERE NOT is_void
