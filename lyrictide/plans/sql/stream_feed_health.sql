-- uses: decoded_records
SELECT batch_id, count(seq) AS n_records,
    count(*) FILTER (status = 'message') AS n_messages,
    count(*) FILTER (status = 'textless') AS n_textless,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (status = 'blank') AS n_blank,
    count(*) FILTER (status = 'message' AND delay > 240) AS n_late
FROM (SELECT unnest(generate_series(min(batch_id), max(batch_id))) AS batch_id FROM decoded_records)
LEFT JOIN decoded_records USING (batch_id)
GROUP BY batch_id
