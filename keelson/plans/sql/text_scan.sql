SELECT line_id, line AS value FROM diagnosis_lines
