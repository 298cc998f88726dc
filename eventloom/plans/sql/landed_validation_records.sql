WITH l AS (SELECT DISTINCT file_path, line_no, line FROM landed_lines)
SELECT file_path, line_no,
       TRY_CAST(CASE WHEN string_split(line, chr(1))[1] <> '\N' THEN string_split(line, chr(1))[1] END AS INTEGER) AS id_titretransport, CASE WHEN string_split(line, chr(1))[2] <> '\N' THEN string_split(line, chr(1))[2] END AS id_lecteurcarte, CASE WHEN string_split(line, chr(1))[3] <> '\N' THEN string_split(line, chr(1))[3] END AS id_type_transport,
       TRY_CAST(CASE WHEN string_split(line, chr(1))[4] <> '\N' THEN string_split(line, chr(1))[4] END AS INTEGER) AS id_date, TRY_CAST(CASE WHEN string_split(line, chr(1))[5] <> '\N' THEN string_split(line, chr(1))[5] END AS INTEGER) AS id_tranchehoraire,
       CASE WHEN string_split(line, chr(1))[6] <> '\N' THEN string_split(line, chr(1))[6] END AS h_validation, TRY_CAST(CASE WHEN string_split(line, chr(1))[7] <> '\N' THEN string_split(line, chr(1))[7] END AS INTEGER) AS nbr_validation
FROM l
WHERE len(string_split(line, chr(1))) = 7 AND (string_split(line, chr(1))[1] = '\N' OR (regexp_full_match(string_split(line, chr(1))[1], '-?[0-9]+') AND TRY_CAST(string_split(line, chr(1))[1] AS INTEGER) IS NOT NULL)) AND (string_split(line, chr(1))[4] = '\N' OR (regexp_full_match(string_split(line, chr(1))[4], '-?[0-9]+') AND TRY_CAST(string_split(line, chr(1))[4] AS INTEGER) IS NOT NULL)) AND (string_split(line, chr(1))[5] = '\N' OR (regexp_full_match(string_split(line, chr(1))[5], '-?[0-9]+') AND TRY_CAST(string_split(line, chr(1))[5] AS INTEGER) IS NOT NULL)) AND (string_split(line, chr(1))[7] = '\N' OR (regexp_full_match(string_split(line, chr(1))[7], '-?[0-9]+') AND TRY_CAST(string_split(line, chr(1))[7] AS INTEGER) IS NOT NULL))
