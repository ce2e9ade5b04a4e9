WITH posts AS (
    SELECT full_path, line_no, try(json_extract(line, '/contact')) AS contact,
        [CASE WHEN json_type(contact, member) = 'VARCHAR' THEN json_extract_string(contact, member) END
            FOR member IN ['name', 'email', 'message']] AS fields,
        CASE
            WHEN (json_type(contact) = 'OBJECT' AND len(json_keys(contact)) > 0) IS NOT TRUE THEN 'bad_request'
            WHEN regexp_full_match(coalesce(fields[3], ''), '[\s\v\x85\pZ]*') THEN 'error'
            ELSE 'success'
        END AS outcome
    FROM $share_lines WHERE file_name = 'contact.jsonl' AND line <> ''
)
SELECT full_path, line_no, outcome, fields[1] AS name, fields[2] AS email, fields[3] AS message,
    CASE outcome WHEN 'error' THEN 'Please enter a message.' WHEN 'success' THEN 'Your message has been sent.' END
        AS notice,
    CASE outcome WHEN 'success' THEN concat('New message from ', fields[1]) END AS subject
FROM posts
