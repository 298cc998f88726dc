SELECT post_id, (unnest(range(len(tok))))::INTEGER AS pos, unnest(tok) AS token
FROM (SELECT post_id, (CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END) AS tok FROM posts)
