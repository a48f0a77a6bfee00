WITH summary AS (
    SELECT count(*) AS total_records, min(year) AS earliest_year, max(year) AS latest_year,
        count(DISTINCT kind_of_business) AS business_categories, count(*) - count(sales) AS null_sales_records
    FROM monthly_sales
),
coverage AS (
    SELECT year, month, month_name, count(*) AS rows_total, count(sales) AS rows_with_sales,
        count(*) - count(sales) AS null_sales_rows
    FROM monthly_sales GROUP BY ALL
)
SELECT * FROM coverage JOIN summary ON year = latest_year
