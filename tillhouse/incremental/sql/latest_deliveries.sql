SELECT * FROM ({{deliveries_in_utc}})
WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, delivery_id DESC) = 1
