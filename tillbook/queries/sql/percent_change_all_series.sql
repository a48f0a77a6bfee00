WITH ${series},
chosen AS (FROM series),
${aligned}
SELECT *, lag(sales_date) OVER w AS previous_date, lag(sales) OVER w AS previous_sales,
    (sales / nullif(previous_sales, 0) - 1) * 100 AS change_pct
FROM aligned WINDOW w AS (PARTITION BY area_id, kind_of_business ORDER BY sales_date)
QUALIFY sales IS NOT NULL
