-- uses: decoded_records
WITH notices AS (
    SELECT try_cast(regexp_extract(id::VARCHAR, '^-?\d+$') AS BIGINT) AS message_id,
        'message' AS status
    FROM (SELECT if(status = 'textless', payload, NULL) -> '$.delete.status.id' AS id
          FROM decoded_records)
)
SELECT seq, batch_id, user_id, payload
FROM decoded_records ANTI JOIN notices USING (message_id, status)
