WITH archived AS (
    SELECT date_trunc('month', full_date)::DATE AS month_start, count(*) AS sales, sum(total) AS revenue
    FROM nds_sales JOIN nds_dates USING (date_id) WHERE full_date IS NOT NULL GROUP BY 1
),
staged AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, count(*) AS sales, sum(round(total, 2)) AS revenue
    FROM sales_data WHERE sale_date IS NOT NULL GROUP BY 1
)
SELECT
    month_start,
    CASE WHEN staged.sales IS NULL THEN 'kept' WHEN archived.sales IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
    coalesce(archived.sales, 0) AS rows_before,
    coalesce(staged.sales, archived.sales) AS row_count,
    coalesce(if(outcome = 'kept', archived.revenue, staged.revenue), 0)::DECIMAL(28, 2) AS total_sum
FROM archived FULL JOIN staged USING (month_start)
