WITH h AS (
  SELECT DISTINCT topic, value FROM web_hits
), n AS (
  SELECT topic, CAST(string_split(value, ',')[2] AS BIGINT) AS seq FROM h WHERE coalesce((len(string_split(value, ',')) = 4
  AND regexp_full_match(string_split(value, ',')[1], '[0-9]+') AND TRY_CAST(string_split(value, ',')[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(string_split(value, ',')[2], '[0-9]+') AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL
  AND string_split(value, ',')[3] <> '' AND NOT regexp_matches(string_split(value, ',')[3], '^\s|\s$')
  AND string_split(value, ',')[4] <> '' AND NOT regexp_matches(string_split(value, ',')[4], '^\s|\s$')), false)
), every_seq AS (
  SELECT topic, unnest(range(max(seq) + 1)) AS seq FROM n GROUP BY topic
), f AS (
  SELECT topic, seq, count(n.seq) AS found FROM every_seq LEFT JOIN n USING (topic, seq) GROUP BY ALL
), m AS (
  SELECT *, max(found) OVER (PARTITION BY topic ORDER BY seq DESC) - found AS missing FROM f
), g AS (
  SELECT *, seq - row_number() OVER (PARTITION BY topic, found, missing ORDER BY seq) AS stretch FROM m
)
SELECT topic, min(seq)::BIGINT AS first_seq, max(seq)::BIGINT AS last_seq, found::BIGINT AS found, missing::BIGINT AS missing
FROM g WHERE missing > 0 GROUP BY topic, found, missing, stretch
