WITH ${series},
chosen AS (FROM series WHERE kind_of_business IN ${pastimes}),
${aligned}
SELECT * FROM aligned
