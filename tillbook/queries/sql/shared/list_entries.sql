list_entries AS (SELECT DISTINCT * FROM label_lists WHERE kind_of_business IS NOT NULL)
