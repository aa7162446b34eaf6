WITH latest AS MATERIALIZED (
    SELECT *, make_timestamp(epoch_us(sold_at))::DATE AS sale_date, NULL AS sale_time
    FROM (SELECT *, 1 AS precedence FROM till_feed UNION ALL SELECT *, 0 FROM till_backlog)
    WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, delivery_id DESC, precedence DESC) = 1
),
judged AS (
    SELECT
        invoice_id, is_void, latest.total,
        CASE
            WHEN greatest(length(invoice_id), length(city), length(customer_type), length(payment_method)) > 50
                OR length(branch) > 5 OR length(gender) > 10 OR length(product_line) > 100 THEN 0
            WHEN NOT is_accepted THEN 1
            WHEN length(product_line) > 50 OR length(branch) > 1 THEN 2
            ELSE 3
        END AS layers_passed,
        unnest([1, 2, 3]) AS layer
    FROM latest
    JOIN (WITH sales_data AS (FROM latest) SELECT invoice_id, is_accepted FROM ({{rounded_staging}})) USING (invoice_id)
),
stored AS (
    SELECT invoice_id, 1 AS layer, sum(total) AS total FROM sales_data GROUP BY 1
    UNION ALL SELECT invoice_id, 2, sum(total)::DECIMAL(38, 6) FROM nds_sales GROUP BY 1
    UNION ALL SELECT invoice_id, 3, sum(total)::DECIMAL(38, 6) FROM fact_sales GROUP BY 1
),
outcomes AS (
    SELECT
        invoice_id, layer,
        CASE
            WHEN is_void THEN if(stored.layer IS NULL, 'absent', 'removed')
            WHEN layer > layers_passed THEN 'rejected'
            ELSE if(stored.layer IS NULL, 'inserted', 'updated')
        END AS outcome,
        CASE
            WHEN is_void THEN NULL
            WHEN layer > layers_passed THEN stored.total
            ELSE if(layer = 1, judged.total, round(judged.total, 2))
        END AS total
    FROM judged LEFT JOIN stored USING (invoice_id, layer)
)
SELECT
    invoice_id,
    min(outcome) FILTER (layer = 1) AS staging_outcome,
    min(outcome) FILTER (layer = 2) AS normalised_outcome,
    min(outcome) FILTER (layer = 3) AS star_outcome,
    (min(total) FILTER (layer = 1))::DECIMAL(18, 6) AS staging_total,
    (min(total) FILTER (layer = 2))::DECIMAL(20, 2) AS normalised_total,
    (min(total) FILTER (layer = 3))::DECIMAL(10, 2) AS star_total
FROM outcomes
GROUP BY invoice_id
