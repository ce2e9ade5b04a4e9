WITH winners AS (SELECT regexp_extract(full_path, '(?s)^(.*)/', 1) AS game, colour FROM $race_winners)
SELECT *, old_score + wins AS new_score
FROM (
    SELECT game, line_no, colour, number::BIGINT AS old_score,
        (SELECT count(*) FROM winners w WHERE w.game = s.game AND w.colour = s.colour) AS wins
    FROM $colour_lines s WHERE is_score
)
