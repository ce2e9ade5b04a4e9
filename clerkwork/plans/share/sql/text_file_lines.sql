SELECT full_path, line_no, line, length(line)::INT AS chars FROM $share_lines WHERE ends_with(full_path, '.txt')
