WITH ${sheets}
SELECT workbook, sheet, year, row_count, column_count, verdict,
    CASE WHEN verdict = 'ok' THEN start_row END AS start_row,
    CASE WHEN verdict = 'ok' THEN stop_row END AS stop_row,
    count(year) OVER w > 0 AND bool_and(verdict IN ('ok', 'skipped')) OVER w AS workbook_ok
FROM sheets WINDOW w AS (PARTITION BY workbook)
