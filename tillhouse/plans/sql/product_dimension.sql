SELECT
    row_number() OVER (ORDER BY product_line, price) AS product_id,
    product_line, price::DECIMAL(10, 2) AS unit_price, count(DISTINCT exact_price) AS source_prices
FROM (SELECT product_line, unit_price AS exact_price, round(unit_price, 2) AS price FROM sales_data)
WHERE product_line IS NOT NULL AND abs(price) < 100000000
GROUP BY product_line, price
