WITH checked AS MATERIALIZED ({{checked_raw_sales}}),
conflicts AS (
    SELECT invoice_id FROM (SELECT DISTINCT {{typed_columns}} FROM checked WHERE is_good)
    GROUP BY invoice_id HAVING count(*) > 1
)
SELECT
    invoice_id, branch, city, total,
    CASE WHEN missing_fields IS NOT NULL THEN 'incomplete' WHEN NOT is_good THEN 'malformed' ELSE 'conflict' END
        AS reason,
    coalesce(missing_fields, malformed_fields) AS bad_fields
FROM checked
WHERE NOT is_good OR invoice_id IN (FROM conflicts)
