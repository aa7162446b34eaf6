WITH records AS MATERIALIZED (SELECT row_number() OVER () AS record_no, * FROM sales_raw),
sales AS (
    SELECT
        'sales_raw' AS table_name,
        any_value(raw_text) FILTER (field_name = 'invoice_id' AND NOT is_missing) AS invoice_id,
        (any_value(raw_text) FILTER (field_name = 'total' AND NOT is_missing AND NOT is_malformed))::DECIMAL(38, 18)
            AS total
    FROM ({{checked_fields}})
    GROUP BY record_no
    UNION ALL SELECT 'till_feed', invoice_id, total FROM till_feed
    UNION ALL SELECT 'sales_data', invoice_id, total FROM sales_data
    UNION ALL SELECT 'nds_sales', invoice_id, total FROM nds_sales
),
offences AS (
    SELECT table_name, 'Check NULL invoice_id' AS check_name FROM sales WHERE invoice_id IS NULL
    UNION ALL
    SELECT table_name, 'Check Duplicate invoice_id' FROM sales GROUP BY table_name, invoice_id HAVING count(*) > 1
    UNION ALL
    SELECT table_name, 'Check Negative Total' FROM sales WHERE total < 0
),
checks AS (
    SELECT
        table_name,
        unnest(['Check NULL invoice_id', 'Check Duplicate invoice_id', 'Check Negative Total']) AS check_name
    FROM (VALUES ('sales_raw'), ('till_feed'), ('sales_data'), ('nds_sales')) names (table_name)
),
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM offences o WHERE o.table_name = c.table_name AND o.check_name = c.check_name)
            AS row_count,
        (SELECT count(*) FROM sales s WHERE s.table_name = c.table_name) AS rows_checked
    FROM checks c
)
SELECT table_name, check_name, if(row_count > 0, 'FAIL', 'PASS') AS check_result, row_count, rows_checked FROM counted
