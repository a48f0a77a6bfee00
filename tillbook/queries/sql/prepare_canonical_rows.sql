WITH ${judged_records}
SELECT batch_id, line_no, area_id, sales_date, year, month, strftime(sales_date, '%b') AS month_name,
    naics_code, kind_of_business, sales
FROM judged_records WHERE NOT faulty
