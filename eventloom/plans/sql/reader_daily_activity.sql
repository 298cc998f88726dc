WITH t AS (
  SELECT DISTINCT ON (tap_id) tap_id, nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS reader_id, tapped_at, validations FROM taps
  WHERE nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') IS NOT NULL
), daily AS (
  SELECT reader_id, CAST(make_timestamp(epoch_us(tapped_at)) AS DATE) AS day, count(*)::BIGINT AS taps, sum(validations)::BIGINT AS validations
  FROM t WHERE tapped_at IS NOT NULL GROUP BY 1, 2
), dim AS (
  SELECT DISTINCT ON (id_lecteur) id_lecteur, station, mode FROM readers
)
SELECT d.reader_id, d.day, dim.station, dim.mode, d.taps, d.validations
FROM daily d LEFT JOIN dim ON dim.id_lecteur = d.reader_id
