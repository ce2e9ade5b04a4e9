SELECT full_path, colour, position, (count(*) OVER (PARTITION BY full_path))::INT AS winners
FROM (
    SELECT DISTINCT full_path, colour, number AS position FROM $colour_lines WHERE NOT is_score
    QUALIFY number = max(number) OVER (PARTITION BY full_path) AND number > 230
)
