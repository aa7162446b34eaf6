WITH checked AS MATERIALIZED ({{checked_exports}}),
statuses AS MATERIALIZED ({{file_statuses}}),
sales_data AS MATERIALIZED (
    SELECT {{typed_columns}} FROM checked JOIN statuses USING (file_name) WHERE status = 'loaded' AND is_complete
),
-- Loaded invoices are neither null nor repeated, so only the check on totals can fail.
built AS (
    SELECT
        (SELECT count(*) FROM statuses WHERE status <> 'loaded') AS refused,
        least(count(*) FILTER (total < 0), 1) AS failed,
        count(*) FILTER (product_fits AND branch_fits) AS facts,
        coalesce(sum(total) FILTER (product_fits AND branch_fits), 0) AS revenue
    FROM ({{rebuilt_sales}})
),
attempts AS (
    SELECT
        *,
        CASE
            WHEN attempt = 1 AND refused > 0 THEN 'load_failed'
            WHEN attempt < 3 AND failed > 0 THEN 'checks_failed'
            ELSE 'published'
        END AS outcome
    FROM (SELECT unnest([1, 2, 3]) AS attempt, * FROM built)
)
SELECT
    attempt, outcome, if(attempt = 1, refused, 0) AS refused_files,
    if(outcome = 'load_failed', NULL, failed) AS failed_checks,
    if(outcome = 'published', facts, 0) AS fact_count,
    if(outcome = 'published', revenue, 0)::DECIMAL(38, 2) AS total_sum
FROM attempts
