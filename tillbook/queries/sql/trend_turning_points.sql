WITH ${running_years},
turns AS (
    SELECT area_id, kind_of_business, sales_date,
        CASE WHEN running > max(running) OVER w THEN 'peak' WHEN running < min(running) OVER w THEN 'trough' END
            AS turn,
        running / 12 AS trend
    FROM running_years
    WINDOW w AS (
        PARTITION BY area_id, kind_of_business ORDER BY sales_date
        RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 6 MONTH FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(*) OVER w = 12 AND turn IS NOT NULL
)
SELECT *, date_diff('month', lag(sales_date) OVER w, sales_date)::INT AS months_since_previous
FROM turns WINDOW w AS (PARTITION BY area_id, kind_of_business ORDER BY sales_date)
