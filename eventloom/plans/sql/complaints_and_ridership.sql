WITH mode_names AS (
  SELECT unnest(['Bus', 'Metro', 'RER', 'Tram', 'Bateau', 'Bus_Nuit']) AS mode
), scores AS (
  SELECT DISTINCT * FROM (WITH p AS (
  SELECT row_number() OVER () AS rid, post_id, created_at, received_at, text FROM posts WHERE text IS NOT NULL
), w AS (
  SELECT rid, unnest(list_filter(list_transform((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: lower(replace(t, chr(304), 'i' || chr(775)))), lambda t: regexp_full_match(t, '[a-z]+'))) AS word, unnest(range(len(list_filter(list_transform((CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END), lambda t: lower(replace(t, chr(304), 'i' || chr(775)))), lambda t: regexp_full_match(t, '[a-z]+'))))) AS pos FROM p
), lex AS (
  SELECT DISTINCT list_name, word FROM lexicons
), kept AS (
  SELECT rid, pos, word FROM w WHERE word NOT IN (SELECT word FROM lex WHERE list_name = 'stop')
), sc AS (
  SELECT rid, count(*) AS nwords,
         sum(CASE WHEN word IN (SELECT word FROM lex WHERE list_name = 'positive') THEN 1
                  WHEN word IN (SELECT word FROM lex WHERE list_name = 'negative') THEN -1 ELSE 0 END) AS score,
         list(word ORDER BY pos) AS words
  FROM kept GROUP BY rid
), scored AS (
  SELECT p.rid, p.post_id, p.created_at, p.received_at, p.text, coalesce(sc.nwords, 0) AS nwords,
         coalesce(sc.score, 0) AS score, coalesce(sc.words, []::VARCHAR[]) AS words
  FROM p LEFT JOIN sc USING (rid)
)
SELECT post_id, score::INTEGER AS score FROM scored)
), named AS (
  SELECT DISTINCT post_id, (TIMESTAMP '1970-01-01' + to_microseconds(epoch_us(created_at)))::DATE AS day, (CASE WHEN hour(make_timestamp(epoch_us(created_at))) >= 3 THEN 2 * hour(make_timestamp(epoch_us(created_at))) - 5 ELSE 2 * hour(make_timestamp(epoch_us(created_at))) + 43 END
   + CASE WHEN minute(make_timestamp(epoch_us(created_at))) > 30 THEN 1 ELSE 0 END)::INTEGER AS slot, mode
  FROM posts, mode_names
  WHERE list_contains(list_transform(regexp_split_to_array(text, '[^\p{L}\p{N}_]+'), lambda t: lower(t)), lower(mode))
), t AS (
  SELECT DISTINCT tap_id, trim(reader_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS reader_id,
         (TIMESTAMP '1970-01-01' + to_microseconds(epoch_us(tapped_at)))::DATE AS day, (CASE WHEN hour(make_timestamp(epoch_us(tapped_at))) >= 3 THEN 2 * hour(make_timestamp(epoch_us(tapped_at))) - 5 ELSE 2 * hour(make_timestamp(epoch_us(tapped_at))) + 43 END
   + CASE WHEN minute(make_timestamp(epoch_us(tapped_at))) > 30 THEN 1 ELSE 0 END)::INTEGER AS slot FROM taps WHERE tapped_at IS NOT NULL
), m AS (
  SELECT day, slot, mode, count(*) AS taps FROM t JOIN (SELECT DISTINCT id_lecteur, mode FROM readers) r ON r.id_lecteur = t.reader_id GROUP BY ALL
), days AS (
  SELECT DISTINCT day FROM t
), voices AS (
  SELECT day, slot, mode, count(*) AS posts, count(*) FILTER (WHERE score < 0) AS complaints FROM named LEFT JOIN scores USING (post_id) GROUP BY ALL
)
SELECT v.day, v.slot, v.mode, v.posts::BIGINT AS posts, v.complaints::BIGINT AS complaints, coalesce(m.taps, 0)::BIGINT AS taps,
       (SELECT avg(coalesce(o.taps, 0)) FROM days d LEFT JOIN m o ON o.day = d.day AND o.slot = v.slot AND o.mode = v.mode WHERE d.day <> v.day)::DOUBLE AS usual_taps
FROM voices v LEFT JOIN m ON m.day = v.day AND m.slot = v.slot AND m.mode = v.mode
