SELECT kind_of_business, grain, period_start, count(*) AS row_count, count(*) - count(sales) AS null_rows,
    count(DISTINCT area_id) FILTER (sales IS NOT NULL) AS reporting_areas, sum(sales)::DECIMAL(28, 2) AS total_sales
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
        unnest([sales_date, date_trunc('quarter', sales_date)::DATE, make_date(year, 1, 1), NULL]) AS period_start
    FROM monthly_sales
)
GROUP BY ALL
