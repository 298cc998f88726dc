WITH tags AS (
  SELECT post_id, epoch_us(created_at) AS us, unnest(list_filter((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: starts_with(t, '#'))) AS tag
  FROM posts
)
SELECT post_id, make_timestamp(us) AS created_at, tag FROM tags
