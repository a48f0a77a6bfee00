WITH keyed AS (SELECT *, sales_date IS NOT NULL AND kind_of_business IS NOT NULL AS has_key FROM staged_sales),
counts AS (
    SELECT area_id, count(*) AS rows_checked,
        count(*) - count(sales_date) AS null_date,
        count(*) - count(year) AS null_year,
        count(*) - count(month) AS null_month,
        count(*) - count(month_name) AS null_month_name,
        count(*) - count(kind_of_business) AS null_label,
        count(*) FILTER (month NOT BETWEEN 1 AND 12) AS month_range,
        count(*) FILTER (year < 0) AS negative_year,
        count(*) FILTER (length(month_name) > 3) AS long_month_name,
        count(*) FILTER (length(naics_code) > 30) AS long_code,
        count(*) FILTER (length(kind_of_business) > 255) AS long_label,
        count(*) FILTER (has_key) - count(DISTINCT (sales_date, naics_code, kind_of_business)) FILTER (has_key)
            AS duplicate_key,
        count(naics_code) FILTER (has_key) - count(DISTINCT (
            sales_date,
            rtrim(lower(strip_accents(naics_code)), ' '),
            rtrim(lower(strip_accents(kind_of_business)), ' ')
        )) FILTER (has_key AND naics_code IS NOT NULL) AS folded_key
    FROM keyed GROUP BY area_id
)
SELECT area_id, rule_name, violations, rows_checked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (area_id, rows_checked)) INTO NAME rule_name VALUE violations)
