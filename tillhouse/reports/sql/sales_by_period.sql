WITH model AS MATERIALIZED (SELECT * FROM ({{model_rows}}) WHERE full_date IS NOT NULL),
labelled AS (
    SELECT 'weekday' AS period, dayname(full_date) AS period_label, total FROM model
    UNION ALL SELECT 'week_no', weekofyear(full_date)::VARCHAR, total FROM model
    UNION ALL SELECT 'week_start', date_trunc('week', full_date)::DATE::VARCHAR, total FROM model
    UNION ALL SELECT 'month_start', date_trunc('month', full_date)::DATE::VARCHAR, total FROM model
    UNION ALL SELECT 'year_no', year(full_date)::VARCHAR, total FROM model
)
SELECT period, period_label, count(*) AS sale_count, sum(total)::DECIMAL(20, 2) AS total_sum, avg(total) AS mean_bill
FROM labelled
GROUP BY ALL
