WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY area_id, year, naics_code, kind_of_business) < 12 AS is_short,
        count(sales) OVER (PARTITION BY area_id, sales_date) = 0 AS is_blank,
        CASE WHEN sales IS NOT NULL THEN sales_date END AS value_date
    FROM monthly_sales
)
SELECT area_id, count(*) AS total_records, count(*) - count(sales) AS null_sales_records,
    min(year) AS earliest_year, max(year) AS latest_year, count(DISTINCT kind_of_business) AS business_categories,
    count(DISTINCT (year, naics_code, kind_of_business)) FILTER (is_short) AS short_years,
    count(DISTINCT sales_date) FILTER (is_blank) AS blank_months, max(value_date) AS last_value_date,
    date_diff('month', max(value_date), (SELECT max(value_date) FROM marked))::INT AS months_behind
FROM marked GROUP BY area_id
