WITH rated AS (
  SELECT DISTINCT ON (post_id) post_id, sentiment_label, list_distinct(list_filter(list_transform((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: lower(replace(t, chr(304), 'i' || chr(775)))), lambda t: regexp_full_match(t, '[a-z]+'))) AS words
  FROM posts WHERE sentiment_label IS NOT NULL AND text IS NOT NULL
), per_word AS (
  SELECT word, count(*)::BIGINT AS posts, avg(sentiment_label)::DOUBLE AS mean_label
  FROM (SELECT sentiment_label, unnest(words) AS word FROM rated) GROUP BY word
)
SELECT word, posts, mean_label, CASE WHEN mean_label > 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM per_word WHERE posts >= 20 AND abs(mean_label) >= 0.5
