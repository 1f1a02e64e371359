SELECT seq, user_id, arrived_at, payload, floor(epoch(arrived_at) / 240)::BIGINT AS batch_id,
    object ->> '$.text' AS text,
    CASE
        WHEN payload = '' THEN 'blank'
        WHEN object IS NULL THEN 'malformed'
        WHEN text IS NULL THEN 'textless'
        ELSE 'message'
    END AS status,
    (object ->> '$.id')::BIGINT AS message_id,
    object ->> '$.lang' AS lang,
    (object -> '$.coordinates.coordinates')::DOUBLE[] AS point,
    len(point) = 2 AND point[1] BETWEEN -125.00 AND -66.93 AND point[2] BETWEEN 24.94 AND 49.59
        AS in_area,
    epoch_us(try_strptime(
        regexp_extract(object ->> '$.created_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
        '%Y-%m-%dT%H:%M:%SZ')) AS created_us,
    (epoch_us(arrived_at) - created_us) / 1000000 AS delay
FROM (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object
    FROM feed_records
)
