SELECT
    selection_id, count(sale_no) AS sale_count,
    coalesce(sum(total), 0)::DECIMAL(20, 2) AS total_sum, avg(rating) AS rating_mean
FROM (SELECT DISTINCT selection_id FROM mark_selections)
LEFT JOIN ({{selected_rows}}) USING (selection_id)
GROUP BY selection_id
