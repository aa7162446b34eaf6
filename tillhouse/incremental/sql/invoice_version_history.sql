WITH openings AS (
    SELECT
        *,
        (
            is_void, branch, city, customer_type, gender, product_line, unit_price, quantity, tax_5_percent, total,
            sold_at, payment_method, cogs, gross_margin_percentage, gross_income, rating
        ) AS content
    FROM (SELECT DISTINCT * FROM ({{deliveries_in_utc}}) WHERE invoice_id IS NOT NULL)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY invoice_id ORDER BY received_at, delivery_id)
)
SELECT
    invoice_id, (row_number() OVER versions)::INT AS version_no, delivery_id, is_void, quantity, total, payment_method,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY invoice_id ORDER BY received_at, delivery_id)
