WITH t AS (
  SELECT DISTINCT ON (tap_id) * FROM taps WHERE tapped_at IS NOT NULL
)
SELECT CAST(make_timestamp(epoch_us(tapped_at)) AS DATE) AS day, count(*)::BIGINT AS taps, count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(tapped_at)) / 1e6 > 3600)::BIGINT AS late_taps,
       max((epoch_us(received_at) - epoch_us(tapped_at)) / 1e6)::DOUBLE AS max_delay_seconds
FROM t GROUP BY 1
