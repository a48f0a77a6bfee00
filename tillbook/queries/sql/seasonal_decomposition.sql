WITH ${series},
trends AS (
    SELECT *, month(sales_date) AS month,
        CASE WHEN count(*) OVER w = 13 THEN (2 * sum(sales) OVER w - first(sales) OVER w - last(sales) OVER w) / 24 END
            AS trend
    FROM series
    WINDOW w AS (
        PARTITION BY area_id, kind_of_business ORDER BY sales_date
        RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 6 MONTH FOLLOWING
    )
),
factors AS (
    SELECT area_id, kind_of_business, month, raw / avg(raw) OVER w AS seasonal_factor
    FROM (SELECT area_id, kind_of_business, month, avg(sales / trend) AS raw FROM trends WHERE trend > 0 GROUP BY ALL)
    WHERE raw > 0 WINDOW w AS (PARTITION BY area_id, kind_of_business)
    QUALIFY count(*) OVER w = 12
)
SELECT area_id, kind_of_business, sales_date, sales, trend, seasonal_factor, sales / seasonal_factor AS adjusted_sales,
    CASE WHEN trend > 0 THEN adjusted_sales / trend END AS irregular
FROM trends LEFT JOIN factors USING (area_id, kind_of_business, month)
