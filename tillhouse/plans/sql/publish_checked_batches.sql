WITH sales AS (
    SELECT
        branch_id, date_trunc('month', full_date)::DATE AS month_start, invoice_id, total,
        row_number() OVER (PARTITION BY branch_id, month_start, invoice_id) AS copy_no
    FROM nds_sales LEFT JOIN nds_dates USING (date_id)
)
SELECT
    branch_id, month_start, count(*) AS row_count,
    count(*) FILTER (invoice_id IS NULL) AS null_ids,
    count(*) FILTER (copy_no = 2) AS duplicate_ids,
    count(*) FILTER (total < 0) AS negative_totals,
    if(null_ids + duplicate_ids + negative_totals = 0, 'published', 'held') AS status,
    if(status = 'published', row_count, 0) AS published_rows
FROM sales
GROUP BY branch_id, month_start
