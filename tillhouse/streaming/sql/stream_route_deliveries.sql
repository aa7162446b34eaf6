SELECT DISTINCT
    delivery_id, invoice_id,
    CASE
        WHEN is_void AND invoice_id IS NOT NULL THEN 'void'
        WHEN {{has_null_sale_field}} THEN 'incomplete'
        WHEN lag_seconds < 0 THEN 'early'
        WHEN lag_seconds > 86400 THEN 'late'
        ELSE 'on_time'
    END AS route,
    lag_seconds
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(sold_at)) / 1e6)::BIGINT AS lag_seconds FROM till_feed)
