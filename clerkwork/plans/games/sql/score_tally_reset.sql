SELECT DISTINCT game, colour, 0::BIGINT AS score FROM $colour_lines
