-- The points that are segmented, before they are standardised.
SELECT ln(unit_price) AS log_price, ln(quantity) AS log_quantity, rating::DOUBLE AS rating
FROM sales_data
WHERE unit_price > 0 AND quantity > 0 AND rating BETWEEN 1 AND 10
ORDER BY invoice_id
