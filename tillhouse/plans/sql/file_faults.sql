-- The counts and soundness of each export, given its `checked` records.
WITH invoices AS (
    SELECT file_name, invoice_id, count(*) AS copies FROM checked WHERE is_complete GROUP BY ALL
)
SELECT
    file_name,
    (SELECT count(*) FROM checked c WHERE c.file_name = f.file_name) AS record_count,
    (SELECT count(*) FROM checked c WHERE c.file_name = f.file_name AND is_wide) AS wide_count,
    (
        SELECT count(*) FROM checked c WHERE c.file_name = f.file_name AND NOT is_wide AND NOT is_complete
    ) AS incomplete_count,
    (SELECT count(malformed_fields) FROM checked c WHERE c.file_name = f.file_name AND is_complete) AS malformed_count,
    (SELECT count(*) FROM invoices i WHERE i.file_name = f.file_name AND copies > 1) AS repeated_invoices,
    (
        SELECT count(DISTINCT invoice_id)
        FROM invoices own JOIN invoices other USING (invoice_id)
        WHERE own.file_name = f.file_name AND other.file_name <> own.file_name
    ) AS shared_invoices,
FROM (SELECT DISTINCT file_name FROM export_lines) f
