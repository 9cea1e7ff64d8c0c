SELECT file_id, line_no, line_text, reason FROM $checked_export_lines WHERE reason IS NOT NULL
