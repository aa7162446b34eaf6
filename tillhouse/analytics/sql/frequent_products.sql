SELECT product_id, count(*) AS sale_estimate, (sum(count(*)) OVER ())::BIGINT AS rows_counted
FROM nds_sales
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY sale_estimate * 200 >= rows_counted
