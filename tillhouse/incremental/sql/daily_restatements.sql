WITH deliveries AS (SELECT DISTINCT * FROM ({{deliveries_in_utc}}) WHERE invoice_id IS NOT NULL),
judged AS (
    SELECT
        d.sold_at::DATE AS sale_date, round(d.total, 2) AS total,
        count(later.delivery_id) = 0 AS is_final,
        d.received_at < d.sold_at::DATE + 1
            AND count(later.delivery_id) FILTER (later.received_at < d.sold_at::DATE + 1) = 0 AS is_reported
    FROM deliveries d
    LEFT JOIN deliveries later
        ON later.invoice_id = d.invoice_id AND (later.received_at, later.delivery_id) > (d.received_at, d.delivery_id)
    WHERE NOT d.is_void AND d.sold_at IS NOT NULL
    GROUP BY d.delivery_id, d.received_at, d.sold_at, d.total
)
SELECT
    sale_date,
    count(*) FILTER (is_reported) AS reported_count,
    coalesce(sum(total) FILTER (is_reported), 0)::DECIMAL(28, 2) AS reported_total,
    count(*) FILTER (is_final) AS final_count,
    coalesce(sum(total) FILTER (is_final), 0)::DECIMAL(28, 2) AS final_total,
    (final_total - reported_total)::DECIMAL(28, 2) AS restated_by
FROM judged
WHERE is_reported OR is_final
GROUP BY sale_date
