WITH ${with_prior},
changes AS (SELECT *, ln(sales / prior_sales) AS change FROM with_prior WHERE sales > 0 AND prior_sales > 0),
deviations AS (SELECT *, change - median(change) OVER (PARTITION BY area_id, kind_of_business) AS deviation FROM changes)
SELECT area_id, kind_of_business, sales_date, sales, prior_sales,
    0.6745 * deviation / median(abs(deviation)) OVER w AS score
FROM deviations WINDOW w AS (PARTITION BY area_id, kind_of_business)
QUALIFY count(*) OVER w >= 24 AND median(abs(deviation)) OVER w >= 1e-9 AND abs(score) > 3.5
