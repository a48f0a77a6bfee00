WITH ${sheet_lines}
SELECT workbook, sheet, row_idx, year, naics_code, kind_of_business FROM lines WHERE in_section
