-- uses: listener_circles decoded_records term_uses
WITH faded AS (
    SELECT circle.user_id, term,
        sum(pow(0.5, ((SELECT max(batch_id) FROM decoded_records) - batch_id) / 5)) AS recent_tf
    FROM listener_circles AS circle
    JOIN decoded_records AS record ON record.user_id = contact_id
    JOIN term_uses USING (seq)
    GROUP BY circle.user_id, term
)
SELECT *, 0.4 + 0.6 * (recent_tf / max(recent_tf) OVER (PARTITION BY user_id)) AS weight
FROM faded
WHERE round(recent_tf, 9) >= 0.1
