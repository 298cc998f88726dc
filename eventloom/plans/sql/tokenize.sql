SELECT post_id, (CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END) AS tokens FROM posts
