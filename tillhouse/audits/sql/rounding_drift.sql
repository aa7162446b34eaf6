SELECT
    branch, city, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS invoice_count,
    count(*) FILTER (round(total, 2) <> total) AS rounded_count, sum(total)::DECIMAL(30, 6) AS exact_total,
    sum(round(total, 2))::DECIMAL(28, 2) AS booked_total, sum(round(total, 2) - total)::DECIMAL(30, 6) AS drift
FROM (SELECT * REPLACE (total::DECIMAL(24, 6) AS total) FROM sales_data WHERE total IS NOT NULL)
GROUP BY 1, 2, 3
