WITH lines AS (
  SELECT list_name, word, count(*) AS copies FROM lexicons GROUP BY 1, 2
), per_word AS (
  SELECT word, bool_or(list_name = 'positive') AS in_pos, bool_or(list_name = 'negative') AS in_neg,
         bool_or(list_name = 'stop') AS in_stop
  FROM lines GROUP BY word
)
SELECT list_name, word, 'unmatchable' AS issue FROM lines WHERE NOT regexp_full_match(word, '[a-z]+')
UNION ALL SELECT list_name, word, 'repeated' FROM lines WHERE copies > 1
UNION ALL SELECT l.list_name, l.word, 'both_polarities' FROM lines l JOIN per_word USING (word)
  WHERE in_pos AND in_neg AND l.list_name IN ('positive', 'negative')
UNION ALL SELECT l.list_name, l.word, 'stop_and_polar' FROM lines l JOIN per_word USING (word)
  WHERE in_stop AND l.list_name IN ('positive', 'negative')
