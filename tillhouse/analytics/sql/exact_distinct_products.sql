-- The numbers that the sketches of distinct products estimate.
SELECT
    ['branch_year', 'branch', 'year', 'all'][grouping(branch_id, year(full_date)) + 1] AS grain,
    branch_id, year(full_date) AS year_no, count(DISTINCT product_id) AS product_count
FROM ({{dated_sales}})
WHERE product_id IS NOT NULL
GROUP BY CUBE (branch_id, year(full_date))
HAVING count(*) > 0
