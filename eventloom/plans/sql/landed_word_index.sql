WITH l AS (
  SELECT DISTINCT file_path, line_no, line FROM landed_lines
), w AS (
  SELECT file_path, lower(replace(unnest(string_split(line, ' ')), chr(304), 'i' || chr(775))) AS word FROM l
), c AS (
  SELECT file_path, word, count(*) AS n FROM w WHERE regexp_full_match(word, '[a-z]+') GROUP BY ALL
)
SELECT file_path, word, n::BIGINT AS n, (count(*) OVER (PARTITION BY word))::BIGINT AS files,
       n * ln((SELECT count(DISTINCT file_path) FROM landed_lines) / (count(*) OVER (PARTITION BY word))) AS weight
FROM c
