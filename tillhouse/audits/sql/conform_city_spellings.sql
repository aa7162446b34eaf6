WITH RECURSIVE spellings AS (
    SELECT city, count(*) AS sale_count, lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g')) AS plain
    FROM sales_data WHERE city IS NOT NULL GROUP BY city
),
links AS (
    SELECT a.city, b.city AS other
    FROM spellings a JOIN spellings b ON a.plain = b.plain OR list_bool_or([
        a.plain[:i - 1] = b.plain[:i - 1]
        AND (a.plain[i + 1:] = b.plain[i + 1:] OR a.plain[i:] = b.plain[i + 1:] OR a.plain[i + 1:] = b.plain[i:])
        FOR i IN range(1, length(a.plain) + 2)
    ])
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.city, links.other FROM reach JOIN links ON links.city = reach.other
)
SELECT
    own.city, first(linked.city ORDER BY linked.sale_count DESC, linked.city) AS conformed_city, own.sale_count,
    sum(linked.sale_count)::BIGINT AS group_sale_count
FROM reach JOIN spellings own ON own.city = reach.city JOIN spellings linked ON linked.city = reach.other
GROUP BY own.city, own.sale_count
