WITH p AS (
  SELECT post_id, list_distinct(list_transform(list_filter(regexp_split_to_array(coalesce(text, ''), '[^\p{L}\p{N}_]+'), lambda t: t <> ''), lambda t: lower(t))) AS words
  FROM (SELECT DISTINCT post_id, text FROM posts)
), k AS (
  SELECT words, list_has_any(words, ['metro', 'greve']) AS matches FROM p
), t AS (
  SELECT count(*) FILTER (matches)::DOUBLE AS m, count(*) FILTER (NOT matches)::DOUBLE AS n FROM k
), w AS (
  SELECT word, count(*) FILTER (matches) AS matching, count(*) FILTER (NOT matches) AS others
  FROM (SELECT matches, unnest(words) AS word FROM k) GROUP BY word
), cells AS (
  SELECT word, matching, others, m, n, unnest([
    {'o': matching, 'e': m * (matching + others) / (m + n)}, {'o': others, 'e': n * (matching + others) / (m + n)},
    {'o': m - matching, 'e': m * (m + n - matching - others) / (m + n)}, {'o': n - others, 'e': n * (m + n - matching - others) / (m + n)}]) AS cell
  FROM w, t WHERE word NOT IN ('metro', 'greve') AND matching * n > others * m
)
SELECT word, matching, others, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score
FROM cells GROUP BY word, matching, others HAVING score >= 3.84
