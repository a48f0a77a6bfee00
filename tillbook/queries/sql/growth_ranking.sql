WITH ${yearly},
annual AS (FROM yearly),
${growth}
SELECT *,
    row_number() OVER (PARTITION BY area_id ORDER BY growth_pct DESC NULLS LAST, kind_of_business)::INT AS growth_rank
FROM growth
