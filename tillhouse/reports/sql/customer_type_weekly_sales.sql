SELECT
    date_trunc('week', full_date)::DATE AS week_start, isoyear(full_date)::INT AS week_year,
    week(full_date)::INT AS week_no, count(*) AS sale_count,
    coalesce(sum(total) FILTER (isodow(full_date) = 1), 0)::DECIMAL(20, 2) AS monday_total,
    coalesce(sum(total) FILTER (isodow(full_date) = 2), 0)::DECIMAL(20, 2) AS tuesday_total,
    coalesce(sum(total) FILTER (isodow(full_date) = 3), 0)::DECIMAL(20, 2) AS wednesday_total,
    coalesce(sum(total) FILTER (isodow(full_date) = 4), 0)::DECIMAL(20, 2) AS thursday_total,
    coalesce(sum(total) FILTER (isodow(full_date) = 5), 0)::DECIMAL(20, 2) AS friday_total,
    coalesce(sum(total) FILTER (isodow(full_date) = 6), 0)::DECIMAL(20, 2) AS saturday_total,
    coalesce(sum(total) FILTER (isodow(full_date) = 7), 0)::DECIMAL(20, 2) AS sunday_total,
    coalesce(sum(total), 0)::DECIMAL(20, 2) AS week_total
FROM ({{model_rows}})
WHERE customer_type = 'Normal' AND full_date IS NOT NULL
GROUP BY 1, 2, 3
