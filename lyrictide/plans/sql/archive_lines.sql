-- uses: decoded_records
SELECT seq, text, (row_number() OVER (ORDER BY seq) - 1) // 10000 AS block_id FROM decoded_records
