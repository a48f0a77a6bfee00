WITH ${sheet_lines},
sums AS (
    SELECT workbook, sheet, row_idx, naics_code, kind_of_business, sum(sales)::DECIMAL(28, 2) AS month_sum
    FROM line_months WHERE in_section GROUP BY ALL HAVING count(sales) = 12
),
total_columns AS (
    SELECT workbook, sheet, max(col_idx) AS col_idx FROM cells WHERE row_idx = 4 AND upper(cell) = 'TOTAL' GROUP BY ALL
)
SELECT sums.*, sales AS stated_total, (sales - month_sum)::DECIMAL(28, 2) AS difference
FROM sums JOIN total_columns USING (workbook, sheet) JOIN amounts USING (workbook, sheet, row_idx, col_idx)
WHERE sales <> month_sum
