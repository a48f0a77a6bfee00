WITH ${sheets}
SELECT workbook, sheet, month, coalesce(header_count, 0) AS header_count, col_idx,
    CASE WHEN contains(header, '(') THEN regexp_extract(header, '\(([^)]*)\)', 1) END AS note,
    CASE WHEN header IS NULL THEN lookalike END AS near_miss
FROM (SELECT workbook, sheet, unnest(range(1, 13))::TINYINT AS month FROM sheets WHERE year IS NOT NULL)
LEFT JOIN headers USING (workbook, sheet, month)
LEFT JOIN (SELECT workbook, sheet, month, arg_max(cell, col_idx) AS lookalike FROM month_cells GROUP BY ALL)
    USING (workbook, sheet, month)
