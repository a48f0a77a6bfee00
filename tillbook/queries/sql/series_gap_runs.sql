WITH ${calendar},
marked AS (
    SELECT *, count(sales) OVER (PARTITION BY area_id, kind_of_business ORDER BY sales_date) AS run,
        count(sales) OVER (PARTITION BY area_id, sales_date) = 0 AS area_wide
    FROM calendar
)
SELECT area_id, kind_of_business, min(sales_date) AS gap_start, max(sales_date) AS gap_end,
    count(*)::INT AS gap_months, count(*) FILTER (area_wide)::INT AS area_wide_months
FROM marked WHERE sales IS NULL GROUP BY area_id, kind_of_business, run
