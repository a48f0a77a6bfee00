WITH ${series}
SELECT *, CASE WHEN count(*) OVER w = 12 THEN sum(sales) OVER w / 12 END AS rolling_12
FROM series WINDOW w AS (PARTITION BY area_id, kind_of_business ORDER BY sales_date ROWS 11 PRECEDING)
