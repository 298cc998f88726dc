WITH t AS (
  SELECT DISTINCT ON (tap_id) tap_id, nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS reader_id, tapped_at, validations FROM taps
  WHERE nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') IS NOT NULL
), per AS (
  SELECT reader_id, make_timestamp((epoch_us(tapped_at) // 3600000000) * 3600000000) AS hour_start,
         count(*) AS taps, sum(validations) AS validations
  FROM t WHERE tapped_at IS NOT NULL GROUP BY 1, 2
), dim AS (SELECT DISTINCT ON (id_lecteur) id_lecteur, mode FROM readers)
SELECT dim.mode, hour_start, sum(taps)::BIGINT AS taps, sum(validations)::BIGINT AS validations
FROM per LEFT JOIN dim ON dim.id_lecteur = per.reader_id GROUP BY 1, 2
