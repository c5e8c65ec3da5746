-- uses: parsed_lines
SELECT line_id, delivered_on, file_path, line_text, reason
FROM parsed_lines
WHERE reason IS NOT NULL
