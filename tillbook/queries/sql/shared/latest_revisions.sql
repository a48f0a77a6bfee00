latest_revisions AS (
    SELECT * FROM sales_revisions
    QUALIFY row_number() OVER (
        PARTITION BY area_id, sales_date, naics_code, kind_of_business ORDER BY published_at DESC, revision_id DESC
    ) = 1
)
