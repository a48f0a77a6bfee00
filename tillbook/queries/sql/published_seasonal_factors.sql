WITH ${sheet_lines},
firsts AS (
    FROM line_months
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY workbook, sheet, in_section, naics_code, kind_of_business)
)
SELECT workbook, sheet, u.naics_code, kind_of_business, month, u.sales, a.sales AS adjusted_sales,
    u.sales / nullif(a.sales, 0) AS seasonal_factor
FROM firsts u JOIN firsts a USING (workbook, sheet, kind_of_business, month)
WHERE u.in_section AND NOT a.in_section AND u.naics_code IS NOT DISTINCT FROM a.naics_code
    AND u.sales IS NOT NULL AND a.sales IS NOT NULL
