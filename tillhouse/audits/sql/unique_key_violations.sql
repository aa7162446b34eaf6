SELECT *
FROM (
    SELECT 'sales_raw' AS table_name, invoice_id AS key_value, count(*) AS row_count, count(DISTINCT t) AS version_count
    FROM sales_raw t GROUP BY 2
    UNION ALL SELECT 'nds_sales', invoice_id, count(*), count(DISTINCT t) FROM nds_sales t GROUP BY 2
    UNION ALL SELECT 'nds_dates', full_date::VARCHAR, count(*), count(DISTINCT t) FROM nds_dates t GROUP BY 2
)
WHERE key_value IS NULL OR row_count > 1
