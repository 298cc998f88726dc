WITH t AS (
  SELECT DISTINCT ON (tap_id) tap_id, nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS reader_id, tapped_at, validations FROM taps
  WHERE nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') IS NOT NULL
)
SELECT reader_id, count(*)::BIGINT AS taps FROM t
WHERE reader_id NOT IN (SELECT id_lecteur FROM readers) GROUP BY reader_id
