-- The raw lines as events.
SELECT * EXCLUDE (line_id, file_name, line, f, money) FROM {parsed_lines}
