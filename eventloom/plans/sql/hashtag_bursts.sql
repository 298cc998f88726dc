WITH tags AS (
  SELECT post_id, epoch_us(created_at) AS us, unnest(list_filter((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: starts_with(t, '#'))) AS tag
  FROM posts
), counts AS (
  SELECT (us // 25000000) * 25000000 AS ws, tag, count(*) AS n FROM tags GROUP BY 1, 2
), scored AS (
  SELECT ws, tag, n,
         coalesce(sum(n) OVER (PARTITION BY tag ORDER BY ws RANGE BETWEEN 500000000 PRECEDING AND 25000000 PRECEDING), 0) / 20.0 AS baseline
  FROM counts
)
SELECT tag, make_timestamp(ws) AS window_start, make_timestamp(ws + 25000000) AS window_end, n::BIGINT AS n,
       baseline::DOUBLE AS baseline
FROM scored WHERE n >= 3 AND n >= baseline * 5
