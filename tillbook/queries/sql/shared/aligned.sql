aligned AS (
    SELECT area_id, kind_of_business, sales_date, sales
    FROM (SELECT DISTINCT area_id, kind_of_business FROM chosen)
    JOIN (SELECT DISTINCT area_id, sales_date FROM chosen) USING (area_id)
    LEFT JOIN chosen USING (area_id, kind_of_business, sales_date)
)
