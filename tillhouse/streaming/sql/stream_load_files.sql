WITH checked AS MATERIALIZED ({{checked_exports}})
SELECT
    f.file_name, status, count(record_no) AS loaded_rows,
    coalesce(sum(round(total::DECIMAL(38, 18), 2)), 0)::DECIMAL(38, 2) AS total_sum
FROM ({{file_statuses}}) f LEFT JOIN checked c ON c.file_name = f.file_name AND status = 'loaded' AND is_complete
GROUP BY ALL
