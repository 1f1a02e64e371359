-- uses: decoded_records
SELECT seq, message_id, batch_id, text,
    if(message_id IS NULL, 1, count(*) OVER (PARTITION BY message_id)) AS deliveries
FROM decoded_records
WHERE status = 'message'
QUALIFY message_id IS NULL OR seq = min(seq) OVER (PARTITION BY message_id)
