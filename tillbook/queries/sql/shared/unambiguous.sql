unambiguous AS (
    FROM selected
    WHERE area_id NOT IN (SELECT area_id FROM selected GROUP BY area_id, kind_of_business, sales_date HAVING count(*) > 1)
)
