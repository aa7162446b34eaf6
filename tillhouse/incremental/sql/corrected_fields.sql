WITH names AS (
    SELECT column_name AS field_name
    FROM (DESCRIBE SELECT * EXCLUDE (delivery_id, received_at, is_void, invoice_id) FROM till_feed)
),
fields AS (
    SELECT * FROM (
        SELECT DISTINCT
            delivery_id, received_at, is_void, invoice_id,
            COLUMNS(* EXCLUDE (delivery_id, received_at, is_void, invoice_id))::VARCHAR
        FROM ({{deliveries_in_utc}}) WHERE invoice_id IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (delivery_id, received_at, is_void, invoice_id))))
),
changes AS MATERIALIZED (
    SELECT field_name, delivery_id FROM fields
    WINDOW versions AS (PARTITION BY invoice_id, field_name ORDER BY received_at, delivery_id)
    QUALIFY NOT is_void AND NOT lag(is_void) OVER versions AND value IS DISTINCT FROM lag(value) OVER versions
)
SELECT
    field_name, count(delivery_id) AS changed_count,
    changed_count / nullif((SELECT count(DISTINCT delivery_id) FROM changes), 0) AS share
FROM names LEFT JOIN changes USING (field_name)
GROUP BY field_name
