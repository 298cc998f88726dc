WITH t AS (
  SELECT DISTINCT ON (tap_id) tap_id, nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS reader_id, tapped_at, validations FROM taps
  WHERE nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') IS NOT NULL
), per AS (
  SELECT reader_id, count(*)::BIGINT AS taps, sum(validations)::BIGINT AS validations FROM t GROUP BY reader_id
)
SELECT reader_id, taps, validations, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (ORDER BY taps DESC, reader_id) AS rank FROM per) WHERE rank <= 10
