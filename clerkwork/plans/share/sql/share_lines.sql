-- Every line of every file.
SELECT full_path, folder, file_name, line_no::INT AS line_no, line
FROM (
    SELECT full_path, folder, file_name, len(pieces) AS last_no,
        generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS pieces FROM $share_files)
) WHERE line_no < last_no OR line <> ''
