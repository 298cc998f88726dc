SELECT lang, word, count(*)::BIGINT AS n
FROM (SELECT lang, unnest((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END)) AS word FROM posts)
GROUP BY lang, word
