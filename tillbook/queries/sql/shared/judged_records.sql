trimmed_records AS (
    SELECT *,
        try_cast(regexp_extract(regexp_replace(year_text, ${padding}), '^([0-9]{4})(\.0*)?$', 1) AS SMALLINT) AS year,
        list_position(${month_names}, lower(regexp_replace(month_text, ${padding})))::TINYINT AS month,
        coalesce(month_text IN ${missing_tokens}, true) AS missing_month,
        CASE WHEN code_text NOT IN ${missing_tokens} THEN code_text END AS naics_code,
        CASE WHEN label_text NOT IN ${missing_tokens} THEN regexp_replace(label_text, ${padding}) END
            AS kind_of_business,
        regexp_replace(sales_text, ${padding}) AS figure
    FROM long_records
),
judged_records AS (
    SELECT *,
        coalesce(regexp_full_match(figure, ${number}), false) AS is_number,
        CASE WHEN is_number THEN try_cast(figure AS DECIMAL(18, 2)) END AS sales,
        make_date(year, month, 1) AS sales_date,
        coalesce(year NOT BETWEEN 1678 AND 2261, true) AS bad_year,
        month IS NULL AND NOT missing_month AS bad_month,
        coalesce(kind_of_business, '') = '' AS blank_label,
        coalesce(length(kind_of_business) > 255, false) AS long_label,
        coalesce(length(naics_code) > 30, false) AS long_code,
        is_number AND sales IS NULL AS oversized_sales,
        bad_year OR month IS NULL OR blank_label OR long_label OR long_code OR oversized_sales AS faulty
    FROM trimmed_records
)
