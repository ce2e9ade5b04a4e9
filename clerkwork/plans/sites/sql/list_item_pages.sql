SELECT list_id, page_no::INT AS page_no, min(item_no) AS first_item_no, max(item_no) AS last_item_no,
    count(*) AS item_count, count(*) FILTER (has_unique) AS unique_count,
    page_no < max(page_no) OVER (PARTITION BY list_id) AS has_more
FROM (
    SELECT *, (row_number() OVER (PARTITION BY list_id ORDER BY item_no, object_id) - 1) // 500 + 1 AS page_no
    FROM site_objects WHERE kind = 'ListItem' AND list_id IS NOT NULL AND item_no IS NOT NULL
) GROUP BY list_id, page_no
