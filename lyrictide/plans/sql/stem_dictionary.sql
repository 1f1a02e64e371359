-- uses: token_uses
SELECT token, stem, count(*) AS occurrences FROM token_uses GROUP BY ALL
