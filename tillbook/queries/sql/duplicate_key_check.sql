WITH ${judged_records}
SELECT batch_id, sales_date, naics_code, kind_of_business, count(*) - 1 AS surplus_rows,
    min(line_no) AS first_line, max(line_no) AS last_line,
    count(DISTINCT coalesce(sales::VARCHAR, '')) > 1 AS conflicting
FROM judged_records WHERE NOT faulty GROUP BY ALL HAVING count(*) > 1
