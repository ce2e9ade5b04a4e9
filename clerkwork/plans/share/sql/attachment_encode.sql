SELECT full_path, 'application/octet-stream' AS content_type, 'attachment; filename= ' || file_name AS disposition,
    octet_length(payload) AS payload_bytes,
    coalesce(array_to_string([text[i + 1:i + 76] || chr(10) FOR i IN range(0, length(text), 76)], ''), '') AS encoded
FROM (SELECT *, to_base64(payload) AS text FROM $share_files WHERE payload IS NOT NULL)
