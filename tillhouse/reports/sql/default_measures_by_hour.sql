SELECT
    year(full_date)::INT AS year_no,
    CASE WHEN regexp_full_match(sale_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}') THEN sale_time[:2]::INT END AS hour_no,
    count(invoice_id) AS invoice_count, count(payment_method) AS payment_count, sum(quantity)::BIGINT AS quantity_sum,
    sum(total)::DECIMAL(20, 2) AS total_sum, sum(tax_5_percent)::DECIMAL(20, 2) AS tax_5_percent_sum,
    sum(gross_income)::DECIMAL(20, 2) AS gross_income_sum, sum(cogs)::DECIMAL(20, 2) AS cogs_sum,
    sum(rating)::DECIMAL(20, 1) AS rating_sum
FROM ({{model_rows}})
GROUP BY 1, 2
