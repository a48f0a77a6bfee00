SELECT as_of, area_id, sales_date, naics_code, kind_of_business, revision_id, sales, status,
    count(*) OVER figure AS known_revisions
FROM (
    SELECT DISTINCT *, unnest([DATE '2024-07-01', DATE '2025-01-01', DATE '2025-07-01']) AS as_of FROM sales_revisions
)
WHERE epoch_us(received_at) < epoch_us(as_of::TIMESTAMP)
WINDOW figure AS (PARTITION BY as_of, area_id, sales_date, naics_code, kind_of_business)
QUALIFY row_number() OVER (figure ORDER BY published_at DESC, revision_id DESC) = 1
