WITH labels AS (
    SELECT kind_of_business, count(*) AS row_count, count(DISTINCT area_id) AS area_count
    FROM monthly_sales GROUP BY ALL
)
SELECT kind_of_business,
    first(kind_of_business) OVER (alike ORDER BY row_count DESC, kind_of_business) AS preferred_label,
    count(*) OVER alike AS spellings, row_count, area_count
FROM labels
WINDOW alike AS (PARTITION BY rtrim(lower(strip_accents(kind_of_business)), ' '))
QUALIFY spellings > 1
