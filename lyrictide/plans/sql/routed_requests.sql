-- uses: themes
SELECT DISTINCT request_id, user_id, coalesce(themes.theme, 'all') AS theme,
    coalesce('Theme: ' || form_value, 'No Theme') AS label,
    floor(epoch(requested_at) / 240)::BIGINT - 1 AS batch_id
FROM theme_requests LEFT JOIN themes ON theme_requests.theme = form_value
