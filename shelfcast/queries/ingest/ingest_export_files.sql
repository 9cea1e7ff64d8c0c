SELECT * EXCLUDE (line_text, reason) FROM $checked_export_lines WHERE reason IS NULL
