-- How many invoices each store has, and how many of them the sample draws.
SELECT branch, city, count(*) AS stratum_size, least(count(*), greatest(5, (count(*) + 99) // 100)) AS quota
FROM sales_data
GROUP BY branch, city
