-- The records of the archived exports, split into their fields.
WITH split AS (
    SELECT
        file_name,
        [
            CASE WHEN token LIKE '"%"' THEN replace(token[2:-2], '""', '"') ELSE token END
            FOR token IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS f
    FROM export_lines
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT
    file_name, len(f) > 17 AS is_wide,
    f[1] AS invoice_id, f[2] AS branch, f[3] AS city, f[4] AS customer_type, f[5] AS gender,
    f[6] AS product_line, f[7] AS unit_price, f[8] AS quantity, f[9] AS tax_5_percent, f[10] AS total,
    f[11] AS sale_date, f[12] AS sale_time, f[13] AS payment_method, f[14] AS cogs,
    f[15] AS gross_margin_percentage, f[16] AS gross_income, f[17] AS rating
FROM split
