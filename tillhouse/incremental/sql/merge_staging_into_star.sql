WITH maps AS MATERIALIZED (SELECT * FROM ({{star_key_maps}}) WHERE star_id IS NOT NULL),
accepted AS MATERIALIZED (SELECT * FROM ({{rounded_staging}}) WHERE is_accepted),
upserted AS MATERIALIZED (SELECT * FROM accepted WHERE length(product_line) <= 50 AND length(branch_code) <= 1),
-- Members of the first star sort before new ones, which keeps their numbers.
customers AS (
    SELECT gender, customer_type, row_number() OVER (ORDER BY min(is_new), gender, customer_type) AS customer_id
    FROM (
        SELECT gender, customer_type, false AS is_new
        FROM nds_customers JOIN maps ON dimension = 'customer' AND nds_id = customer_id
        UNION ALL SELECT gender, customer_type, true FROM upserted
    )
    GROUP BY gender, customer_type
),
products AS (
    SELECT product_line, unit_price, row_number() OVER (ORDER BY min(is_new), product_line, unit_price) AS product_id
    FROM (
        SELECT product_line, unit_price, false AS is_new
        FROM nds_products JOIN maps ON dimension = 'product' AND nds_id = product_id
        UNION ALL SELECT product_line, unit_price, true FROM upserted
    )
    GROUP BY product_line, unit_price
),
branches AS (
    SELECT branch_code, city, row_number() OVER (ORDER BY min(is_new), branch_code, city) AS branch_id
    FROM (
        SELECT branch_code, city, false AS is_new
        FROM nds_branches JOIN maps ON dimension = 'branch' AND nds_id = branch_id
        UNION ALL SELECT branch_code, city, true FROM upserted
    )
    GROUP BY branch_code, city
),
dates AS (
    SELECT full_date, row_number() OVER (ORDER BY min(is_new), full_date) AS date_id
    FROM (
        SELECT full_date, false AS is_new FROM nds_dates JOIN maps ON dimension = 'date' AND nds_id = date_id
        UNION ALL SELECT full_date, true FROM upserted
    )
    GROUP BY full_date
)
SELECT * FROM ({{build_star_schema}}) ANTI JOIN accepted USING (invoice_id)
UNION ALL
SELECT
    invoice_id, customer_id, product_id, branch_id, date_id, sale_time, quantity,
    total::DECIMAL(10, 2), tax_5_percent::DECIMAL(10, 2), gross_income::DECIMAL(10, 2), cogs::DECIMAL(10, 2),
    rating::DECIMAL(3, 1), payment_method
FROM upserted
JOIN customers USING (gender, customer_type)
JOIN products USING (product_line, unit_price)
JOIN branches USING (branch_code, city)
JOIN dates USING (full_date)
