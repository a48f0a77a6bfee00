${aligned},
aligned_means AS (
    SELECT *,
        CASE WHEN count(sales) OVER w3 = 3 THEN sum(sales) OVER w3 / 3 END AS mean_3,
        CASE WHEN count(sales) OVER w6 = 6 THEN sum(sales) OVER w6 / 6 END AS mean_6,
        CASE WHEN count(sales) OVER w12 = 12 THEN sum(sales) OVER w12 / 12 END AS mean_12
    FROM aligned
    WINDOW w3 AS (PARTITION BY area_id, kind_of_business ORDER BY sales_date ROWS 2 PRECEDING),
        w6 AS (PARTITION BY area_id, kind_of_business ORDER BY sales_date ROWS 5 PRECEDING),
        w12 AS (PARTITION BY area_id, kind_of_business ORDER BY sales_date ROWS 11 PRECEDING)
)
