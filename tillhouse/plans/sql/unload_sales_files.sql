WITH spelt AS (
    SELECT DISTINCT COLUMNS(*)::VARCHAR
    FROM (
        SELECT
            invoice_id, branch_code AS branch, city, customer_type, gender, product_line, unit_price, quantity,
            tax_5_percent, total, strftime(full_date, '%-m/%-d/%Y') AS sale_date,
            if(regexp_full_match(sale_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), sale_time[:5], NULL)
                AS sale_time,
            payment_method, cogs, gross_margin_percentage, gross_income, rating
        FROM ({{model_rows}})
    )
),
records AS MATERIALIZED (SELECT row_number() OVER () AS record_no, *, list_value(*COLUMNS(*)) AS texts FROM spelt)
SELECT
    invoice_id,
    date_trunc('month', try_strptime(sale_date, '%m/%d/%Y'))::DATE AS month_start,
    array_to_string([if(regexp_matches(t, '[,"]'), '"' || replace(t, '"', '""') || '"', t) FOR t IN texts], ',')
        AS line_text
FROM ({{checked_records}})
WHERE missing_fields IS NULL AND malformed_fields IS NULL AND NOT regexp_matches(array_to_string(texts, ''), '[\r\n]')
QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1
