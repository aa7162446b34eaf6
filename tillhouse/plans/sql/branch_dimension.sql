SELECT
    row_number() OVER (ORDER BY branch, city) AS branch_id,
    branch AS branch_code, city, length(branch) <= 1 AS fits_star
FROM (SELECT DISTINCT branch, city FROM sales_data WHERE branch IS NOT NULL AND city IS NOT NULL)
