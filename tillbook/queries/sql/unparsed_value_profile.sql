WITH ${judged_records}
SELECT regexp_replace(figure, '[0-9]+', '9', 'g') AS shape, count(*) AS records,
    count(DISTINCT batch_id) AS batches, count(DISTINCT area_id) AS areas, min(sales_text) AS example,
    100 * count(*) / (SELECT count(*) FROM long_records) AS share_pct
FROM judged_records WHERE NOT is_number AND sales_text NOT IN ${missing_tokens} GROUP BY 1
