-- Each model row once for every selection that covers it.
WITH model AS MATERIALIZED (
    SELECT
        row_number() OVER () AS sale_no, * REPLACE (month(full_date) AS month_no, day(full_date) AS day_no),
        coalesce(gender = 'Male' AND customer_type = 'Normal', false) AS customer_flag
    FROM ({{model_rows}})
),
matches AS (
    SELECT selection_id, sale_no FROM model JOIN mark_selections ON field_set = 'everything'
    UNION
    SELECT selection_id, sale_no FROM model JOIN mark_selections USING (customer_flag) WHERE field_set = 'flag'
    UNION
    SELECT selection_id, sale_no FROM model JOIN mark_selections USING (month_no, day_no) WHERE field_set = 'month_day'
    UNION
    SELECT selection_id, sale_no FROM model JOIN mark_selections USING (branch_code, city, payment_method)
    WHERE field_set = 'store_payment'
    UNION
    SELECT selection_id, sale_no FROM model JOIN mark_selections USING (customer_type, gender, product_line)
    WHERE field_set = 'group_line'
    UNION
    SELECT selection_id, sale_no FROM model JOIN mark_selections USING (product_line) WHERE field_set = 'line'
)
SELECT * FROM matches JOIN model USING (sale_no)
