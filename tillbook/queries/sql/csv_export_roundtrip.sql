SELECT area_id, year, month_name,
    CASE WHEN naics_code NOT IN ${missing_tokens} THEN naics_code END AS naics_code,
    CASE WHEN kind_of_business NOT IN ${missing_tokens} THEN kind_of_business END AS kind_of_business, sales
FROM monthly_sales
