WITH RECURSIVE cells AS MATERIALIZED (
    SELECT branch_id, full_date, sum(total) AS revenue FROM ({{dated_sales}}) WHERE total > 0 GROUP BY ALL
),
indexes AS (
    SELECT DISTINCT 0 AS iteration, full_date, 1::DOUBLE AS day_index FROM cells
    UNION ALL
    SELECT iteration + 1, full_date, unscaled / avg(unscaled) OVER ()
    FROM (
        SELECT iteration, full_date, sum(revenue)::DOUBLE / sum(store_size) AS unscaled
        FROM cells
        JOIN (
            SELECT iteration, branch_id, sum(revenue)::DOUBLE / sum(day_index) AS store_size
            FROM cells JOIN indexes USING (full_date)
            WHERE iteration < 10
            GROUP BY iteration, branch_id
        ) USING (branch_id)
        GROUP BY iteration, full_date
    )
)
SELECT full_date, count(*) AS store_count, sum(revenue)::DECIMAL(20, 2) AS revenue, day_index
FROM cells JOIN indexes USING (full_date)
WHERE iteration = 10
GROUP BY full_date, day_index
