-- The data lines of all audit sheets, with every wanted column.
WITH split AS (
    SELECT folder AS audit, full_path, line_no, string_split(line, chr(9)) AS cells,
        regexp_extract(full_path, '\.(report|users|estimated)\.tsv\z', 1) AS sheet,
        first(cells) OVER file AS header, row_number() OVER file AS place
    FROM $share_lines WHERE line <> '' AND sheet <> ''
    WINDOW file AS (PARTITION BY full_path ORDER BY line_no)
)
SELECT audit, full_path, line_no, sheet,
    nullif(cells[list_position(header, 'User ID')], '') AS user_id,
    nullif(cells[list_position(header, 'User Name')], '') AS user_name,
    nullif(cells[list_position(header, 'Report Title')], '') AS report_title,
    nullif(cells[list_position(header, 'Title')], '') AS title,
    nullif(cells[list_position(header, 'Position Number')], '') AS position_number,
    nullif(cells[list_position(header, 'Permission Name')], '') AS permission_name
FROM split WHERE place > 1
