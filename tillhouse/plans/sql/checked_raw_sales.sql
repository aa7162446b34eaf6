WITH records AS MATERIALIZED (SELECT row_number() OVER () AS record_no, * FROM sales_raw)
SELECT *, missing_fields IS NULL AND malformed_fields IS NULL AS is_good FROM ({{checked_records}})
