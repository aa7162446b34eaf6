SELECT
    month(full_date)::INT AS month_no, day(full_date)::INT AS day_no,
    count(total) AS bill_count, avg(total) AS mean_bill
FROM ({{model_rows}})
GROUP BY 1, 2
