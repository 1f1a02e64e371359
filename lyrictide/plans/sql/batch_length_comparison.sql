-- uses: route_themes term_uses
WITH cuts AS (
    SELECT seq, batch_seconds, floor(epoch(arrived_at) / batch_seconds)::BIGINT AS batch
    FROM (SELECT seq, arrived_at, unnest([60, 120, 180, 240]) AS batch_seconds FROM feed_records)
), spans AS (
    SELECT batch_seconds, max(batch) - min(batch) + 1 AS n_batches,
        unnest((SELECT list(theme) FROM themes)) AS theme
    FROM cuts GROUP BY batch_seconds
), batches AS (
    SELECT batch_seconds, theme, batch, count(DISTINCT seq) AS n, count(DISTINCT term) AS n_terms
    FROM cuts JOIN route_themes USING (seq) LEFT JOIN term_uses USING (seq)
    GROUP BY ALL
)
SELECT batch_seconds, theme, n_batches, n_batches - count(*) FILTER (n_terms > 0) AS n_starved,
    coalesce(max(n), 0) AS max_messages, coalesce(sum(n), 0) / n_batches AS mean_messages,
    coalesce(sum(n_terms), 0) / n_batches AS mean_terms
FROM spans LEFT JOIN batches USING (batch_seconds, theme)
GROUP BY batch_seconds, theme, n_batches
