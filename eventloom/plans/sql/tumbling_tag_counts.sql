WITH tags AS (
  SELECT post_id, epoch_us(created_at) AS us, unnest(list_filter((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: starts_with(t, '#'))) AS tag
  FROM posts
), counts AS (
  SELECT (us // 25000000) * 25000000 AS ws, tag, count(*) AS n FROM tags GROUP BY 1, 2
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 25000000) AS window_end, tag, n::BIGINT AS n FROM counts
