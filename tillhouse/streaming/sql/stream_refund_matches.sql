WITH deliveries AS (SELECT DISTINCT * FROM ({{deliveries_in_utc}}) WHERE NOT is_void)
SELECT
    refund.delivery_id, refund.invoice_id, count(sale.delivery_id) AS candidate_count,
    first(sale.delivery_id ORDER BY sale.sold_at DESC, sale.delivery_id DESC) AS sale_delivery_id
FROM deliveries refund
LEFT JOIN deliveries sale
    ON sale.branch = refund.branch AND sale.city = refund.city AND sale.product_line = refund.product_line
    AND sale.unit_price = refund.unit_price AND sale.quantity = -refund.quantity::BIGINT
    AND sale.sold_at BETWEEN refund.sold_at - INTERVAL 168 HOUR AND refund.sold_at
WHERE refund.quantity < 0
GROUP BY refund.delivery_id, refund.invoice_id
