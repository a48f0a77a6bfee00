cells AS (
    SELECT * EXCLUDE (raw), regexp_replace(raw, ${padding}) AS cell
    FROM (
        SELECT workbook, sheet, row_idx, (generate_subscripts(cells, 1) - 1)::INT AS col_idx,
            unnest(cells) AS raw, unnest(is_numeric) AS is_numeric
        FROM sheet_rows
    )
    WHERE raw NOT IN ${missing_tokens}
),
extents AS (
    SELECT workbook, sheet, nullif(regexp_extract(regexp_replace(sheet, ${padding}), '^[0-9]{4}$'), '') AS digits,
        max(row_idx) + 1 AS row_count, max(len(cells))::INT AS column_count
    FROM sheet_rows GROUP BY ALL
),
month_cells AS (
    SELECT workbook, sheet, col_idx, cell, list_position(${month_names}, lower(cell[:3]))::TINYINT AS month,
        regexp_full_match(cell[4:], '\.?[\s\p{Z}]*' || digits || '([\s\p{Z}]*\([^)]*\))?') AS is_header
    FROM cells JOIN extents USING (workbook, sheet)
    WHERE row_idx = 4 AND contains(cell, digits) AND month IS NOT NULL
),
headers AS (
    SELECT workbook, sheet, month, count(*)::INT AS header_count, max(col_idx) AS col_idx,
        arg_max(cell, col_idx) AS header
    FROM month_cells WHERE is_header GROUP BY ALL
),
markers AS (
    SELECT workbook, sheet, row_idx, upper(regexp_replace(cell, '[\s\p{Z}\x0b\x85]', '', 'g')) AS marker
    FROM cells WHERE col_idx = 1
),
starts AS (SELECT workbook, sheet, min(row_idx) AS start_row FROM markers WHERE marker = 'NOTADJUSTED' GROUP BY ALL),
stops AS (
    SELECT workbook, sheet, min(row_idx) AS stop_row FROM markers JOIN starts USING (workbook, sheet)
    WHERE marker = 'ADJUSTED(2)' AND row_idx > start_row GROUP BY ALL
),
sheets AS (
    SELECT *, digits::SMALLINT AS year,
        CASE WHEN digits IS NULL THEN 'skipped'
            WHEN row_count < 7 OR column_count < 3 THEN 'too_small'
            WHEN months IS NULL THEN 'no_month_header'
            WHEN start_row IS NULL THEN 'no_start_marker'
            WHEN stop_row IS NULL THEN 'no_stop_marker'
            ELSE 'ok' END AS verdict
    FROM extents
    LEFT JOIN (SELECT workbook, sheet, count(*) AS months FROM headers GROUP BY ALL) USING (workbook, sheet)
    LEFT JOIN starts USING (workbook, sheet)
    LEFT JOIN stops USING (workbook, sheet)
)
