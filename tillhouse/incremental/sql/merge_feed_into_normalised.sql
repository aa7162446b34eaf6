WITH fed AS MATERIALIZED ({{upsert_staging_from_feed}}),
standing AS MATERIALIZED (
    SELECT * FROM nds_sales ANTI JOIN (SELECT * FROM ({{latest_deliveries}}) WHERE is_void) USING (invoice_id)
)
SELECT * FROM (
    WITH sales_data AS (FROM fed), nds_sales AS (FROM standing)
    SELECT * FROM ({{merge_staging_into_normalised}})
)
