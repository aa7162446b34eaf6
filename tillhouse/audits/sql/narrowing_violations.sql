SELECT invoice_id, column_name, 'too_long' AS problem, length(content)::INT AS text_length, NULL AS number_value
FROM (
    SELECT
        invoice_id,
        unnest(['branch', 'gender', 'invoice_id', 'customer_type', 'payment_method', 'city', 'product_line'])
            AS column_name,
        unnest([branch, gender, invoice_id, customer_type, payment_method, city, product_line]) AS content,
        unnest([1, 10, 20, 20, 20, 50, 50]) AS width
    FROM sales_data
)
WHERE length(content) > width
UNION ALL
SELECT invoice_id, column_name, 'overflow', NULL, amount
FROM sales_data
UNPIVOT (
    amount FOR column_name IN (unit_price, tax_5_percent, total, cogs, gross_income, gross_margin_percentage, rating)
)
WHERE abs(amount) >= CASE column_name
    WHEN 'rating' THEN 99.95 WHEN 'gross_margin_percentage' THEN 999.995 ELSE 99999999.995
END
