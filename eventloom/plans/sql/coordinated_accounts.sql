WITH p AS (
  SELECT DISTINCT post_id, user_id, created_at, text FROM posts
), tags AS (
  SELECT DISTINCT post_id, user_id, epoch_us(created_at) AS us, tag
  FROM (SELECT *, unnest(string_split(text, ' ')) AS tag FROM p) WHERE starts_with(tag, '#')
), joint AS (
  SELECT a.user_id, b.user_id AS other, count(DISTINCT a.post_id) AS posts
  FROM tags a JOIN tags b ON a.tag = b.tag AND a.user_id <> b.user_id AND abs(a.us - b.us) <= 10000000 GROUP BY ALL
), totals AS (
  SELECT user_id, count(*) AS posts FROM p GROUP BY user_id
)
SELECT x.user_id AS user_a, x.other AS user_b, x.posts AS joint_a, y.posts AS joint_b, (x.posts + y.posts) / (s.posts + t.posts) AS share
FROM joint x JOIN joint y ON x.user_id = y.other AND x.other = y.user_id
JOIN totals s ON s.user_id = x.user_id JOIN totals t ON t.user_id = x.other
WHERE x.user_id < x.other AND x.posts >= 2 AND y.posts >= 2
