-- The rows of `records` with the names of their missing and of their malformed fields; null if there are none.
SELECT *
FROM records
JOIN (
    SELECT
        record_no,
        string_agg(field_name, ',' ORDER BY field_no) FILTER (is_missing) AS missing_fields,
        string_agg(field_name, ',' ORDER BY field_no) FILTER (is_malformed) AS malformed_fields
    FROM ({{checked_fields}})
    GROUP BY record_no
) USING (record_no)
