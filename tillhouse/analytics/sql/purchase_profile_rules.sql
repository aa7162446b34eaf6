WITH subsets AS (
    SELECT
        unnest(range(1, 32)) AS mask,
        [
            'city=' || city, 'customer_type=' || customer_type, 'gender=' || gender,
            'payment_method=' || payment_method, 'product_line=' || product_line
        ] AS all_traits
    FROM sales_data
),
counts AS (
    SELECT [all_traits[i] FOR i IN range(1, 6) IF (mask >> (i - 1)) % 2 = 1] AS traits, count(*) AS purchases
    FROM subsets
    GROUP BY mask, traits
    HAVING list_count(traits) = len(traits)
),
rules AS (SELECT *, unnest(traits) AS conclusion FROM counts WHERE purchases * 200 >= (SELECT count(*) FROM sales_data))
SELECT
    array_to_string(p.traits, ' & ') AS premise, conclusion, r.purchases AS rule_count,
    r.purchases / p.purchases AS confidence, confidence / (c.purchases / (SELECT count(*) FROM sales_data)) AS lift
FROM rules r
JOIN counts p ON p.traits = [trait FOR trait IN r.traits IF trait <> conclusion]
JOIN counts c ON c.traits = [conclusion]
WHERE r.purchases * 2 >= p.purchases
