WITH ${judged_records}
SELECT batch_id, line_no, rule_name, area_id, raw_value
FROM judged_records, LATERAL (VALUES
    ('bad_year', bad_year, year_text),
    ('missing_month', missing_month, month_text),
    ('bad_month', bad_month, month_text),
    ('blank_label', blank_label, label_text),
    ('long_label', long_label, label_text),
    ('long_code', long_code, code_text),
    ('oversized_sales', oversized_sales, sales_text)
) rules(rule_name, broken, raw_value)
WHERE broken
