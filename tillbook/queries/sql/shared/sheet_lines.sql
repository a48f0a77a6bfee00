${sheets},
lines AS (
    SELECT workbook, sheet, row_idx, year, row_idx < stop_row AS in_section, label.cell AS kind_of_business,
        nullif(CASE WHEN code.is_numeric THEN regexp_replace(code.cell, '\.0*$', '') ELSE code.cell END, '')
            AS naics_code
    FROM (FROM cells WHERE col_idx = 1 AND cell <> '') AS label
    LEFT JOIN (FROM cells WHERE col_idx = 0) AS code USING (workbook, sheet, row_idx)
    JOIN sheets USING (workbook, sheet)
    WHERE verdict = 'ok' AND row_idx > start_row AND row_idx <> stop_row
),
amounts AS (
    SELECT workbook, sheet, row_idx, col_idx, try_cast(cell AS DECIMAL(18, 2)) AS sales
    FROM cells WHERE regexp_full_match(cell, ${number})
),
line_months AS (
    SELECT workbook, sheet, row_idx, year, month, naics_code, kind_of_business, sales, in_section
    FROM (SELECT *, unnest(range(1, 13))::TINYINT AS month FROM lines)
    LEFT JOIN headers USING (workbook, sheet, month)
    LEFT JOIN amounts USING (workbook, sheet, row_idx, col_idx)
)
