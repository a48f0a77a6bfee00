WITH ${with_prior}
SELECT area_id, s.kind_of_business, sales_date, s.sales, t.sales AS total_sales,
    s.sales / nullif(t.sales, 0) * 100 AS share_pct,
    (t.sales / nullif(t.prior_sales, 0) - 1) * 100 AS total_change_pct,
    (s.sales - s.prior_sales) / nullif(t.prior_sales, 0) * 100 AS contribution_points
FROM with_prior s JOIN with_prior t USING (area_id, sales_date)
WHERE t.kind_of_business = ${total} AND s.kind_of_business <> ${total}
