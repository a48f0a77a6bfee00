${series},
calendar AS (
    SELECT area_id, kind_of_business, sales_date, sales
    FROM (
        SELECT area_id, kind_of_business,
            unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 MONTH))::DATE AS sales_date
        FROM series GROUP BY area_id, kind_of_business
    )
    LEFT JOIN series USING (area_id, kind_of_business, sales_date)
)
