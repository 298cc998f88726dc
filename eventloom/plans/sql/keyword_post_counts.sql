WITH hits AS (
  SELECT epoch_us(created_at) AS us, unnest(list_filter(['metro', 'greve', 'rer'], lambda k: list_contains(pieces, k))) AS keyword
  FROM (SELECT created_at, list_transform(regexp_split_to_array(text, '[^\p{L}\p{N}_]+'), lambda t: lower(t)) AS pieces FROM posts WHERE text IS NOT NULL)
)
SELECT keyword, make_timestamp((us // 25000000) * 25000000) AS window_start,
       make_timestamp((us // 25000000) * 25000000 + 25000000) AS window_end, count(*)::BIGINT AS posts
FROM hits GROUP BY 1, 2, 3
