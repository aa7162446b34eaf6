-- Whether each export is loaded, a repeat or unsound, given its `checked` records.
WITH files AS MATERIALIZED (
    SELECT file_name, wide_count + malformed_count + repeated_invoices = 0 AS is_sound FROM ({{file_faults}})
),
sound AS (SELECT file_name, invoice_id FROM checked JOIN files USING (file_name) WHERE is_sound AND is_complete),
repeats AS (
    SELECT later.file_name FROM sound later JOIN sound earlier USING (invoice_id)
    WHERE earlier.file_name < later.file_name
)
SELECT
    file_name,
    CASE WHEN NOT is_sound THEN 'unsound' WHEN file_name IN (FROM repeats) THEN 'repeat' ELSE 'loaded' END AS status
FROM files
