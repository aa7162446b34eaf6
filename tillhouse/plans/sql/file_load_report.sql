WITH checked AS MATERIALIZED ({{checked_exports}})
SELECT *, wide_count + malformed_count + repeated_invoices = 0 AS is_sound FROM ({{file_faults}})
