WITH sheets AS (
    SELECT full_path, folder AS audit, regexp_extract(full_path, '\.(report|users|estimated)\.tsv\z', 1) AS sheet,
        string_split(coalesce([l FOR l IN regexp_split_to_array(body, '\r?\n') IF l <> ''][1], ''), chr(9)) AS header,
        CASE sheet
            WHEN 'report' THEN ['User ID', 'User Name', 'Report Title']
            WHEN 'users' THEN ['User ID', 'Title', 'Position Number']
            ELSE ['Position Number', 'Permission Name']
        END AS wanted
    FROM $share_files WHERE sheet <> ''
), key_counts AS (
    SELECT full_path, if(sheet = 'estimated', position_number, user_id) AS sheet_key, count(*) AS n
    FROM $sheet_lines GROUP BY ALL
)
SELECT full_path, audit, sheet,
    any_value(coalesce(array_to_string([w FOR w IN wanted IF NOT list_contains(header, w)], ','), ''))
        AS missing_columns,
    coalesce(sum(n), 0)::BIGINT AS data_rows, coalesce(sum(n) FILTER (sheet_key IS NULL), 0)::BIGINT AS null_keys,
    count(sheet_key) FILTER (n > 1) AS repeated_keys
FROM sheets LEFT JOIN key_counts USING (full_path)
GROUP BY full_path, audit, sheet
