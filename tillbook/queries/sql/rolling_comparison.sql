WITH ${series},
chosen AS (FROM series WHERE kind_of_business IN ${essentials}),
${aligned_means}
SELECT area_id, sales_date,
    max(mean_12) FILTER (kind_of_business = 'Pantry markets') AS "Pantry markets",
    max(mean_12) FILTER (kind_of_business = 'Charging depots') AS "Charging depots"
FROM aligned_means GROUP BY ALL
