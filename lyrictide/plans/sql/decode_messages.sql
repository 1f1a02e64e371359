-- uses: decoded_records
SELECT seq, batch_id, status, text FROM decoded_records
