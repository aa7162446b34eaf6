SELECT *
FROM (SELECT DISTINCT {{typed_columns}} FROM ({{checked_raw_sales}}) WHERE is_good)
QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1
