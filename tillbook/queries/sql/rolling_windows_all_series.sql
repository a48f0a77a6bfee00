WITH ${series},
chosen AS (FROM series),
${aligned_means}
SELECT * FROM aligned_means
