-- The bills in which the estimated quantiles must have about the right rank.
SELECT city, list(total ORDER BY total) AS bills
FROM nds_sales JOIN nds_branches USING (branch_id)
WHERE total IS NOT NULL
GROUP BY city
