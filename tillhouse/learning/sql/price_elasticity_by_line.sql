SELECT
    product_line, sale_count,
    if(both_vary, slope, NULL) AS elasticity, if(both_vary, height, NULL) AS intercept,
    if(both_vary, fit, NULL) AS r_squared
FROM (
    SELECT
        product_line, count(*) AS sale_count,
        count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1 AS both_vary,
        regr_slope(ln(quantity), ln(unit_price)) AS slope, regr_intercept(ln(quantity), ln(unit_price)) AS height,
        regr_r2(ln(quantity), ln(unit_price)) AS fit
    FROM nds_sales JOIN nds_products USING (product_id)
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY product_line
)
