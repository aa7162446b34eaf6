WITH pairs AS (
    SELECT
        invoice_id, s.invoice_id IS NOT NULL AS is_staged, n.invoice_id IS NOT NULL AS is_stored,
        s.sale_date, n.full_date, round(s.total, 2) AS staged_total, n.total AS stored_total,
        (s.sale_date, s.quantity, round(s.total, 2), s.payment_method)
            IS DISTINCT FROM (n.full_date, n.quantity, n.total, n.payment_method) AS differs
    FROM sales_data s
    FULL JOIN (FROM nds_sales LEFT JOIN nds_dates USING (date_id) WHERE invoice_id IS NOT NULL) n USING (invoice_id)
),
invoices AS (
    SELECT
        date_trunc('month', coalesce(any_value(sale_date), min(full_date)))::DATE AS month_start,
        CASE
            WHEN NOT bool_or(is_stored) THEN 'staged_only'
            WHEN NOT bool_or(is_staged) THEN 'stored_only'
            WHEN count(*) > 1 THEN 'repeated'
            WHEN bool_or(differs) THEN 'different'
            ELSE 'equal'
        END AS status,
        any_value(staged_total) AS staged, sum(stored_total) AS stored
    FROM pairs
    GROUP BY invoice_id
)
SELECT
    month_start, status, count(*) AS invoice_count,
    coalesce(sum(staged), 0)::DECIMAL(28, 2) AS staged_total, coalesce(sum(stored), 0)::DECIMAL(28, 2) AS stored_total
FROM invoices
GROUP BY ALL
