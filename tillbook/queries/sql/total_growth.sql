WITH ${yearly},
annual AS (FROM yearly WHERE kind_of_business IN ${pastimes}),
${growth}
SELECT * FROM growth
