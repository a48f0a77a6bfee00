WITH ${judged_records}
SELECT batch_id, month_text, count(*) AS records FROM judged_records WHERE bad_month GROUP BY ALL
