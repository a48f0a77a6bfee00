WITH announced AS (
    FROM sales_revisions
    QUALIFY row_number() OVER (
        PARTITION BY area_id, sales_date, naics_code, kind_of_business, published_at ORDER BY revision_id DESC
    ) = 1
),
openers AS (
    FROM announced
    WINDOW w AS (PARTITION BY area_id, sales_date, naics_code, kind_of_business ORDER BY published_at)
    QUALIFY row_number() OVER w = 1 OR sales IS DISTINCT FROM lag(sales) OVER w
)
SELECT area_id, sales_date, naics_code, kind_of_business, row_number() OVER w::INT AS version_no, revision_id, sales,
    published_at AS valid_from, lead(published_at) OVER w AS valid_to
FROM openers
WINDOW w AS (PARTITION BY area_id, sales_date, naics_code, kind_of_business ORDER BY published_at)
