WITH figures AS (
    SELECT kind_of_business, list({'status': status, 'sales': sales} ORDER BY published_at, revision_id) AS story
    FROM sales_revisions GROUP BY area_id, sales_date, naics_code, kind_of_business
),
changes AS (
    SELECT kind_of_business, 100 * ((story[-1].sales - story[1].sales) / story[1].sales) AS change
    FROM figures
    WHERE story[1].status = 'preliminary' AND story[1].sales > 0
        AND story[-1].status = 'revised' AND story[-1].sales IS NOT NULL
)
SELECT kind_of_business, count(*) AS figures, count(*) FILTER (change > 0) AS revised_up,
    count(*) FILTER (change < 0) AS revised_down, avg(change) AS mean_change_pct,
    avg(abs(change)) AS mean_abs_change_pct, max(abs(change)) AS max_abs_change_pct
FROM changes GROUP BY ALL
