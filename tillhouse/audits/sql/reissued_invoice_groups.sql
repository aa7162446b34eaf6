WITH RECURSIVE links AS (
    SELECT DISTINCT a.invoice_id, b.invoice_id AS other_id
    FROM till_feed a JOIN till_feed b USING (branch, city, sold_at, product_line, total)
    WHERE NOT a.is_void AND NOT b.is_void AND a.invoice_id <> b.invoice_id
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.invoice_id, links.other_id FROM reach JOIN links ON links.invoice_id = reach.other_id
)
SELECT invoice_id, min(other_id) AS group_id, count(*) AS group_size FROM reach GROUP BY invoice_id
