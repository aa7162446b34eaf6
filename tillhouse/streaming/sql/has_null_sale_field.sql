-- The condition that some sale field of a delivery is null.
invoice_id IS NULL OR branch IS NULL OR city IS NULL OR customer_type IS NULL OR gender IS NULL
OR product_line IS NULL OR unit_price IS NULL OR quantity IS NULL OR tax_5_percent IS NULL OR total IS NULL
OR sold_at IS NULL OR payment_method IS NULL OR cogs IS NULL OR gross_margin_percentage IS NULL
OR gross_income IS NULL OR rating IS NULL
