WITH checked AS MATERIALIZED ({{checked_exports}}),
files AS MATERIALIZED (SELECT * FROM ({{file_statuses}}) JOIN ({{file_faults}}) USING (file_name)),
sales_data AS MATERIALIZED (
    SELECT {{typed_columns}} FROM checked JOIN files USING (file_name) WHERE status = 'loaded' AND is_complete
),
staged AS MATERIALIZED ({{rounded_staging}}),
fates AS (
    SELECT 'load' AS stage, concat_ws(
        ',',
        if(wide_count > 0, 'too_many_fields', NULL),
        if(malformed_count > 0, 'malformed_field', NULL),
        if(repeated_invoices > 0, 'invoice_twice', NULL),
        if(status = 'repeat', 'invoice_in_earlier_file', NULL),
        if(status = 'loaded', 'missing_field', NULL)
    ) AS outcome
    FROM checked JOIN files USING (file_name) WHERE status <> 'loaded' OR NOT is_complete
    UNION ALL
    SELECT 'normalise', concat_ws(
        ',',
        if(length(customer_type) > 20, 'customer_type_too_long', NULL),
        if(length(invoice_id) > 20, 'invoice_id_too_long', NULL),
        if(length(payment_method) > 20, 'payment_method_too_long', NULL),
        if(abs(unit_price) >= 100000000, 'unit_price_overflow', NULL),
        if(abs(tax_5_percent) >= 100000000, 'tax_5_percent_overflow', NULL),
        if(abs(total) >= 100000000, 'total_overflow', NULL),
        if(abs(cogs) >= 100000000, 'cogs_overflow', NULL),
        if(abs(gross_margin_percentage) >= 1000, 'gross_margin_percentage_overflow', NULL),
        if(abs(gross_income) >= 100000000, 'gross_income_overflow', NULL),
        if(abs(rating) >= 100, 'rating_overflow', NULL)
    )
    FROM staged WHERE NOT is_accepted
    UNION ALL
    SELECT 'star', concat_ws(
        ',',
        if(length(branch_code) > 1, 'no_branch', NULL),
        if(length(product_line) > 50, 'no_product', NULL),
        if(length(branch_code) <= 1 AND length(product_line) <= 50, 'published', NULL)
    )
    FROM staged WHERE is_accepted
)
SELECT stage, outcome, count(*) AS record_count FROM fates GROUP BY ALL
