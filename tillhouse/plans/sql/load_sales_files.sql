WITH checked AS MATERIALIZED ({{checked_exports}})
SELECT {{typed_columns}}
FROM checked JOIN ({{file_statuses}}) USING (file_name)
WHERE status = 'loaded' AND is_complete
