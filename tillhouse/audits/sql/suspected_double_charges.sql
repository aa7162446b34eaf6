WITH purchases AS (
    SELECT *, epoch(try_cast(sale_time AS TIME))::INT AS second_no
    FROM sales_data
    WHERE COLUMNS(['branch', 'city', 'sale_date', 'product_line', 'unit_price', 'payment_method']) IS NOT NULL
        AND quantity > 0
        AND regexp_full_match(sale_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
)
SELECT
    invoice_id, lag(invoice_id) OVER twins AS earlier_invoice_id,
    second_no - lag(second_no) OVER twins AS gap_seconds, total
FROM purchases
WINDOW twins AS (
    PARTITION BY branch, city, sale_date, product_line, unit_price, quantity, payment_method
    ORDER BY sale_time, invoice_id
)
QUALIFY gap_seconds <= 120
