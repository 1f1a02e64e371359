-- uses: decoded_records themes
SELECT seq, theme, batch_id
FROM decoded_records JOIN themes ON theme = 'all' OR contains(text, theme)
WHERE status = 'message'
