WITH t AS (
  SELECT DISTINCT ON (tap_id) tap_id, nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS reader_id, tapped_at, validations FROM taps
  WHERE nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') IS NOT NULL
), cells AS (
  SELECT DISTINCT reader_id, CAST(make_timestamp(epoch_us(tapped_at)) AS DATE) AS day, ((((epoch_us(tapped_at) % 86400000000) + 86400000000) % 86400000000) // 3600000000) AS hour FROM t WHERE tapped_at IS NOT NULL
), days AS (SELECT DISTINCT reader_id, day FROM cells),
hours AS (SELECT reader_id, day, unnest(range(6, 22)) AS hour FROM days)
SELECT h.reader_id, h.day, make_timestamp(epoch_us(CAST(h.day AS TIMESTAMP)) + h.hour * 3600000000) AS hour_start
FROM hours h ANTI JOIN cells c ON c.reader_id = h.reader_id AND c.day = h.day AND c.hour = h.hour
