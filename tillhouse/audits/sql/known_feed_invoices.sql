-- The full key check that the screen stands in for.
SELECT DISTINCT
    invoice_id,
    EXISTS (FROM sales_data s WHERE s.invoice_id = f.invoice_id)
    OR EXISTS (FROM nds_sales s WHERE s.invoice_id = f.invoice_id) AS is_known
FROM till_feed f
WHERE invoice_id IS NOT NULL
