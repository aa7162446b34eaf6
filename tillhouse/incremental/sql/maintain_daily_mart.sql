SELECT
    sale_date, branch, city, count(*) AS invoice_count,
    sum(round(total, 2))::DECIMAL(28, 2) AS total_sum, max(round(total, 2))::DECIMAL(18, 2) AS largest_total
FROM ({{upsert_staging_from_feed}})
GROUP BY ALL
