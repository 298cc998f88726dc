WITH tags AS (
  SELECT post_id, epoch_us(created_at) AS us, unnest(list_filter((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: starts_with(t, '#'))) AS tag
  FROM posts
), per_post AS (
  SELECT DISTINCT post_id, tag FROM tags
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(DISTINCT a.post_id)::BIGINT AS posts
FROM per_post a JOIN per_post b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY 1, 2
