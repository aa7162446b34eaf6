SELECT
    row_number() OVER (ORDER BY full_date) AS date_id, full_date, day(full_date)::INT AS day_no,
    month(full_date)::INT AS month_no, year(full_date)::INT AS year_no, dayname(full_date) AS weekday
FROM (SELECT DISTINCT sale_date AS full_date FROM sales_data WHERE sale_date IS NOT NULL)
