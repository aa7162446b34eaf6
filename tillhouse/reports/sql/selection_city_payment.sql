SELECT selection_id, city, payment_method, count(*) AS sale_count, sum(total)::DECIMAL(20, 2) AS total_sum
FROM ({{selected_rows}})
GROUP BY ALL
