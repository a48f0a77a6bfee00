WITH ${sheet_lines}
SELECT * EXCLUDE (in_section) FROM line_months WHERE in_section
