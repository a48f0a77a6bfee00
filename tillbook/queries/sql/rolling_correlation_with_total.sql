WITH ${series}
SELECT area_id, s.kind_of_business, sales_date, count(*) OVER w::INT AS paired_months,
    CASE WHEN min(s.sales) OVER w < max(s.sales) OVER w AND min(t.sales) OVER w < max(t.sales) OVER w
        THEN corr(s.sales, t.sales) OVER w END AS correlation
FROM series s JOIN series t USING (area_id, sales_date)
WHERE t.kind_of_business = ${total} AND s.kind_of_business <> ${total}
WINDOW w AS (PARTITION BY area_id, s.kind_of_business ORDER BY sales_date RANGE INTERVAL 23 MONTH PRECEDING)
QUALIFY paired_months >= 18
