WITH records AS (SELECT 0 AS record_no, * FROM sales_raw),
fields AS MATERIALIZED ({{checked_fields}}),
tops AS (
    SELECT field_name, raw_text AS top_value, count(*) AS top_count
    FROM fields WHERE NOT is_missing
    GROUP BY field_name, raw_text
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY top_count DESC, top_value) = 1
)
SELECT
    field_name,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (is_malformed) AS malformed_count,
    count(DISTINCT raw_text) FILTER (NOT is_missing) AS distinct_count,
    (max(length(raw_text)) FILTER (NOT is_missing))::INT AS max_length,
    top_value,
    top_count
FROM (SELECT column_name AS field_name FROM (DESCRIBE sales_raw))
LEFT JOIN fields USING (field_name)
LEFT JOIN tops USING (field_name)
GROUP BY ALL
