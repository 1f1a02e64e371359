-- uses: build_index
SELECT *, count(*) OVER (PARTITION BY lang, genre) AS subgroup_size
FROM (
    SELECT track_id, coalesce(lang, 'unknown') AS lang, coalesce(genre, 'unknown') AS genre
    FROM (SELECT DISTINCT track_id FROM build_index)
    LEFT JOIN (
        SELECT * FROM track_tags QUALIFY tag_id = max(tag_id) OVER (PARTITION BY track_id)
    ) USING (track_id)
)
