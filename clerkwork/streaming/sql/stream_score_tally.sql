SELECT game, colour, count(*) AS races, count(position) AS wins
FROM (SELECT DISTINCT full_path, game, colour FROM $colour_lines WHERE NOT is_score)
LEFT JOIN $race_winners USING (full_path, colour)
GROUP BY game, colour
