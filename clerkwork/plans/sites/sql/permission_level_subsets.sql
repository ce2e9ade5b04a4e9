WITH RECURSIVE subsets AS (
    SELECT list_sort(list_distinct([lower(l) FOR l IN levels])) AS basket, []::VARCHAR[] AS levels
    FROM $site_assignments
    UNION ALL
    SELECT basket, list_append(levels, member)
    FROM (SELECT *, unnest(basket) AS member FROM subsets) WHERE len(levels) = 0 OR member > levels[-1]
)
SELECT levels, len(levels)::INT AS level_count, count(*) AS support FROM subsets GROUP BY levels
