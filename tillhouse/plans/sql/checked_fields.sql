-- One row per field of each row of `records`, which needs a `record_no`: is it missing, is it malformed?
WITH fields AS (
    SELECT
        record_no,
        unnest(range(17)) AS field_no,
        unnest([
            'invoice_id', 'branch', 'city', 'customer_type', 'gender', 'product_line', 'unit_price', 'quantity',
            'tax_5_percent', 'total', 'sale_date', 'sale_time', 'payment_method', 'cogs',
            'gross_margin_percentage', 'gross_income', 'rating'
        ]) AS field_name,
        unnest([
            invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity,
            tax_5_percent, total, sale_date, sale_time, payment_method, cogs,
            gross_margin_percentage, gross_income, rating
        ]) AS raw_text
    FROM records
)
SELECT
    *,
    coalesce(raw_text, '') IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) AS is_missing,
    NOT is_missing AND NOT CASE
        WHEN field_name = 'branch' THEN length(raw_text) <= 5
        WHEN field_name = 'gender' THEN length(raw_text) <= 10
        WHEN field_name = 'product_line' THEN length(raw_text) <= 100
        WHEN field_name IN ('invoice_id', 'city', 'customer_type', 'payment_method') THEN length(raw_text) <= 50
        WHEN field_name = 'quantity' THEN regexp_full_match(raw_text, '-?[0-9]{1,9}')
        WHEN field_name = 'sale_date' THEN
            regexp_full_match(raw_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            AND coalesce(year(try_strptime(raw_text, '%m/%d/%Y')) BETWEEN 1678 AND 2261, false)
        WHEN field_name = 'sale_time' THEN
            regexp_full_match(raw_text, '[0-9]{1,2}:[0-9]{1,2}')
            AND try_cast(split_part(raw_text, ':', 1) AS INT) < 24
            AND try_cast(split_part(raw_text, ':', 2) AS INT) < 60
        ELSE regexp_full_match(raw_text, '-?[0-9]{1,20}(\.[0-9]{1,18})?')
    END AS is_malformed
FROM fields
