-- uses: stream_recommend
SELECT theme, kind, entry, batch_id, rank, label, artist, score
FROM stream_recommend
QUALIFY batch_id = if(
    kind = 'word',
    (SELECT max(batch_id) FROM decoded_records),
    max(batch_id) OVER (PARTITION BY theme, kind)
)
