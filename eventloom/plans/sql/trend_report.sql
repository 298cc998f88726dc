WITH short AS (
  WITH tags AS (
  SELECT post_id, epoch_us(created_at) AS us, unnest(list_filter((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: starts_with(t, '#'))) AS tag
  FROM posts
), counts AS (
  SELECT (us // 25000000) * 25000000 AS ws, tag, count(*) AS n FROM tags GROUP BY 1, 2
), ranked AS (
  SELECT ws, tag, n, row_number() OVER (PARTITION BY ws ORDER BY n DESC, tag) AS rank,
         count(*) OVER (PARTITION BY ws) AS distinct_tags
  FROM counts
) SELECT * FROM ranked WHERE rank <= 10
), long AS (
  WITH tags AS (
  SELECT post_id, epoch_us(created_at) AS us, unnest(list_filter((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: starts_with(t, '#'))) AS tag
  FROM posts
), counts AS (
  SELECT (us // 25000000) * 25000000 - k * 25000000 AS ws, tag, count(*) AS n
  FROM tags, range(2) r(k) GROUP BY 1, 2
), ranked AS (
  SELECT ws, tag, n, row_number() OVER (PARTITION BY ws ORDER BY n DESC, tag) AS rank,
         count(*) OVER (PARTITION BY ws) AS distinct_tags
  FROM counts
) SELECT * FROM ranked WHERE rank <= 10
), both_sizes AS (
  SELECT 25 AS secs, * FROM short UNION ALL SELECT 50 AS secs, * FROM long
)
SELECT secs::INTEGER AS window_seconds, make_timestamp(ws) AS window_start, 0::INTEGER AS line_no,
       'Popular topics in last ' || secs || ' seconds (' || distinct_tags || ' total):' AS line
FROM both_sizes WHERE rank = 1
UNION ALL
SELECT secs::INTEGER, make_timestamp(ws), rank::INTEGER, tag || ' (' || n || ' tweets)' FROM both_sizes
