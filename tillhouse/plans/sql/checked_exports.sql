WITH records AS MATERIALIZED (SELECT row_number() OVER () AS record_no, * FROM ({{export_records}}))
SELECT *, NOT is_wide AND missing_fields IS NULL AS is_complete FROM ({{checked_records}})
