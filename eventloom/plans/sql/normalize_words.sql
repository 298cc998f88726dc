SELECT post_id, list_filter(list_transform((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: lower(replace(t, chr(304), 'i' || chr(775)))), lambda t: regexp_full_match(t, '[a-z]+')) AS words FROM posts
