WITH t AS (
  SELECT DISTINCT ON (tap_id) * FROM taps WHERE tapped_at IS NOT NULL
)
SELECT nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS reader_id, count(*)::BIGINT AS taps, count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(tapped_at)) / 1e6 > 3600)::BIGINT AS late_taps,
       (count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(tapped_at)) / 1e6 > 3600) / count(*))::DOUBLE AS late_share
FROM t WHERE nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') IS NOT NULL GROUP BY 1
