WITH offered AS (
    SELECT area_id, sales_date, [naics_code] AS code, kind_of_business, count(*) AS copies,
        CASE WHEN count(*) = 1 THEN max(sales) END AS new_sales
    FROM staged_sales WHERE sales_date IS NOT NULL AND kind_of_business IS NOT NULL GROUP BY ALL
),
published AS (
    SELECT area_id, sales_date, [naics_code] AS code, kind_of_business, sales_id, sales AS old_sales
    FROM monthly_sales WHERE area_id IN (SELECT area_id FROM staged_sales)
)
SELECT area_id, sales_date, code[1] AS naics_code, kind_of_business,
    CASE WHEN copies > 1 THEN 'ambiguous' WHEN sales_id IS NULL THEN 'added' WHEN copies IS NULL THEN 'removed'
        WHEN old_sales IS NOT DISTINCT FROM new_sales THEN NULL
        WHEN old_sales IS NULL THEN 'filled' WHEN new_sales IS NULL THEN 'blanked' ELSE 'revised' END AS change_type,
    old_sales, new_sales, (new_sales::DECIMAL(27, 2) - old_sales) AS difference
FROM offered FULL JOIN published USING (area_id, sales_date, code, kind_of_business)
WHERE change_type IS NOT NULL
