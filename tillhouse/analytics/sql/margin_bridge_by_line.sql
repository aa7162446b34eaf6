WITH years AS (
    SELECT
        product_line, year(full_date)::INT AS year_no, sum(quantity)::BIGINT AS units,
        sum(unit_price::DECIMAL(20, 2) * quantity)::DECIMAL(30, 2) AS net_sales,
        (net_sales - sum(cogs))::DECIMAL(30, 2) AS profit,
        net_sales::DOUBLE / units AS price, sum(cogs)::DOUBLE / units AS cost
    FROM nds_sales JOIN nds_products USING (product_id) JOIN nds_dates USING (date_id)
    WHERE quantity > 0 AND cogs IS NOT NULL AND unit_price IS NOT NULL AND full_date IS NOT NULL
    GROUP BY 1, 2
),
effects AS (
    SELECT
        y.product_line, y.year_no, y.units, y.net_sales, y.profit,
        (y.units - b.units) * (b.price - b.cost) AS volume_effect,
        (y.price - b.price) * y.units AS price_effect,
        (b.cost - y.cost) * y.units AS cost_effect
    FROM years y LEFT JOIN years b ON b.product_line IS NOT DISTINCT FROM y.product_line AND b.year_no = y.year_no - 1
)
SELECT * REPLACE (
    if(abs(volume_effect) <= 1e-6, 0, volume_effect) AS volume_effect,
    if(abs(price_effect) <= 1e-6, 0, price_effect) AS price_effect,
    if(abs(cost_effect) <= 1e-6, 0, cost_effect) AS cost_effect
)
FROM effects
