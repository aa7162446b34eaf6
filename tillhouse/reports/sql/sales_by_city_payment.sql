SELECT city, payment_method, sum(total)::DECIMAL(20, 2) AS total_sum FROM ({{model_rows}}) GROUP BY ALL
