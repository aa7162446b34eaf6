SELECT
    invoice_id, {{dimension_ids}},
    unit_price::DECIMAL(10, 2) AS unit_price, sale_time, quantity,
    tax_5_percent::DECIMAL(10, 2) AS tax_5_percent, total::DECIMAL(10, 2) AS total, payment_method,
    cogs::DECIMAL(10, 2) AS cogs, gross_margin_percentage::DECIMAL(5, 2) AS gross_margin_percentage,
    gross_income::DECIMAL(10, 2) AS gross_income, rating::DECIMAL(3, 1) AS rating
FROM ({{rounded_staging}})
WHERE is_accepted
