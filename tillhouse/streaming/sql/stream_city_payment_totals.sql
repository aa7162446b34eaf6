SELECT city, payment_method, count(*) AS invoice_count, sum(round(total, 2))::DECIMAL(28, 2) AS total_sum
FROM ({{latest_deliveries}})
WHERE NOT is_void
GROUP BY ALL
