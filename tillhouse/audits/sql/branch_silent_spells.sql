WITH days AS (
    SELECT full_date, row_number() OVER (ORDER BY full_date) AS place, count(*) OVER () AS day_count
    FROM (SELECT DISTINCT full_date FROM nds_dates WHERE full_date IS NOT NULL)
),
silent AS (
    SELECT *, place - row_number() OVER (PARTITION BY branch_id ORDER BY place) AS spell
    FROM (SELECT branch_id, unnest((SELECT list(days) FROM days), recursive := true) FROM nds_branches)
    ANTI JOIN (FROM nds_sales JOIN nds_dates USING (date_id)) USING (branch_id, full_date)
)
SELECT
    branch_id, min(full_date) AS first_day, max(full_date) AS last_day, count(*)::INT AS silent_days,
    CASE
        WHEN count(*) = day_count THEN 'never'
        WHEN min(place) = 1 THEN 'leading'
        WHEN max(place) = day_count THEN 'trailing'
        ELSE 'between'
    END AS kind
FROM silent
GROUP BY branch_id, spell, day_count
HAVING count(*) >= 5
