-- Staging under the names and places of the normalised layer, with whether each row fits that layer.
SELECT
    *,
    coalesce(greatest(abs(unit_price), abs(tax_5_percent), abs(total), abs(cogs), abs(gross_income)), 0) < 100000000
    AND coalesce(abs(gross_margin_percentage), 0) < 1000
    AND coalesce(abs(rating), 0) < 100
    AND greatest(length(invoice_id), length(customer_type), length(payment_method)) <= 20
    AND gender IS NOT NULL AND customer_type IS NOT NULL
    AND product_line IS NOT NULL AND unit_price IS NOT NULL
    AND branch_code IS NOT NULL AND city IS NOT NULL
    AND full_date IS NOT NULL AS is_accepted
FROM (
    SELECT
        invoice_id, branch AS branch_code, city, customer_type, gender, product_line, sale_date AS full_date,
        sale_time, quantity, payment_method,
        round(unit_price, 2) AS unit_price, round(tax_5_percent, 2) AS tax_5_percent, round(total, 2) AS total,
        round(cogs, 2) AS cogs, round(gross_margin_percentage, 2) AS gross_margin_percentage,
        round(gross_income, 2) AS gross_income, round(rating, 1) AS rating
    FROM sales_data
)
