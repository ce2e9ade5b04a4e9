SELECT full_path, folder, file_name,
    if(contains(file_name, '.'), lower(string_split(file_name, '.')[-1]), '') AS extension, size_bytes, modified_at
FROM $share_files
