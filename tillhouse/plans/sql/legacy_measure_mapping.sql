WITH rounded AS (
    SELECT
        invoice_id, round(gross_income, 2) AS income, round(gross_margin_percentage, 2) AS margin,
        coalesce(abs(income), 0) < 1000 AND coalesce(abs(margin), 0) < 100000000 AS fits
    FROM sales_data
)
SELECT
    invoice_id,
    (CASE WHEN fits THEN income END)::DECIMAL(5, 2) AS gross_margin_percentage,
    (CASE WHEN fits THEN margin END)::DECIMAL(10, 2) AS gross_income,
    fits
FROM rounded
