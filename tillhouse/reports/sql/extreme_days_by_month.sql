WITH days AS (
    SELECT
        month(full_date)::INT AS month_no, day(full_date)::INT AS day_no,
        (sum(total) * 100)::DOUBLE / count(*) AS cents
    FROM ({{model_rows}})
    WHERE full_date IS NOT NULL AND total IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    month_no,
    first(day_no ORDER BY cents, day_no) AS low_day, min(cents) / 100 AS low_mean,
    first(day_no ORDER BY cents DESC, day_no) AS high_day, max(cents) / 100 AS high_mean
FROM days
GROUP BY month_no
