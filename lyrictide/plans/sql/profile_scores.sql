-- uses: listener_profiles build_index
WITH queries AS (SELECT user_id AS query, term, weight FROM listener_profiles)
SELECT query AS user_id, track_id, score FROM (${positive_cosines})
