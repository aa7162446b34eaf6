SELECT
    branch_id, rule_name, count(gap) AS checked_count, count(*) FILTER (abs(gap) > 0.01) AS failed_count,
    coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.01), 0)::DECIMAL(32, 4) AS gap_sum
FROM (
    SELECT
        branch_id, unnest(['tax', 'total', 'income']) AS rule_name,
        unnest([tax_5_percent - net * 0.05, total - (net + tax_5_percent), gross_income - (net - cogs)]) AS gap
    FROM (SELECT *, unit_price::DECIMAL(20, 2) * quantity AS net FROM nds_sales JOIN nds_products USING (product_id))
)
GROUP BY ALL
