WITH ${yearly}
SELECT * FROM yearly
