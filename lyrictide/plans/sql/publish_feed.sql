-- uses: decoded_records
SELECT payload, count(*) AS copies FROM decoded_records WHERE in_area GROUP BY payload
