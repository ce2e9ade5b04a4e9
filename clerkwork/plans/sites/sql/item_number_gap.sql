WITH pairs AS (
    SELECT list_id, item_no, lead(item_no::BIGINT) OVER list - item_no AS difference, row_number() OVER list AS place
    FROM site_objects WHERE list_id IS NOT NULL AND item_no IS NOT NULL
    WINDOW list AS (PARTITION BY list_id ORDER BY item_no, object_id)
    QUALIFY difference IS NOT NULL
), steps AS (
    SELECT list_id, difference AS step FROM pairs GROUP BY list_id, difference
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY count(*) DESC, min(place)) = 1
)
SELECT list_id, step, arg_min(item_no, place) FILTER (difference <> step) + step AS missing,
    count(*) FILTER (difference <> step) AS irregular
FROM pairs JOIN steps USING (list_id)
GROUP BY list_id, step
