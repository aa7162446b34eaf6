SELECT * FROM nds_sales JOIN nds_dates USING (date_id) WHERE branch_id IS NOT NULL AND full_date IS NOT NULL
