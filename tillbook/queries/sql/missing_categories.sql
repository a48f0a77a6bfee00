WITH ${list_entries},
reported AS (SELECT area_id, kind_of_business AS label, count(sales) AS figures FROM monthly_sales GROUP BY ALL),
areas AS (
    SELECT area_id, list(label) AS labels, coalesce(list(label) FILTER (figures > 0), []) AS valued,
        list(rtrim(lower(strip_accents(label)), ' ')) FILTER (figures > 0) AS spellings
    FROM reported GROUP BY area_id
)
SELECT area_id, list_name, kind_of_business,
    CASE WHEN list_contains(labels, kind_of_business) THEN 'only_nulls'
        WHEN list_contains(spellings, rtrim(lower(strip_accents(kind_of_business)), ' ')) THEN 'other_spelling'
        ELSE 'absent' END AS reason
FROM areas JOIN list_entries ON NOT list_contains(valued, kind_of_business)
