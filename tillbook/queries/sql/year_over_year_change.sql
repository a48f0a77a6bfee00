WITH ${with_prior}
SELECT *, (sales / nullif(prior_sales, 0) - 1) * 100 AS change_pct, sum(sales) OVER w::DECIMAL(28, 2) AS ytd_sales,
    count(prior_sales) OVER w::INT AS matched_months,
    (sum(sales) FILTER (prior_sales IS NOT NULL) OVER w / nullif(sum(prior_sales) OVER w, 0) - 1) * 100
        AS ytd_change_pct
FROM with_prior WINDOW w AS (PARTITION BY area_id, kind_of_business, year(sales_date) ORDER BY sales_date)
