-- The facts of the streamed star by their natural keys. Their ids depend on the order of arrival.
SELECT
    invoice_id, customer_type, gender, product_line, round(unit_price, 2)::DECIMAL(10, 2) AS unit_price,
    branch AS branch_code, city, sold_at::DATE AS full_date, quantity, round(total, 2)::DECIMAL(10, 2) AS total
FROM ({{deliveries_in_utc}}) d
WHERE invoice_id IS NOT NULL
    AND (is_void OR NOT ({{has_null_sale_field}} OR greatest(abs(d.unit_price), abs(d.total)) >= 99999999.995))
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, delivery_id DESC) = 1 AND NOT is_void
