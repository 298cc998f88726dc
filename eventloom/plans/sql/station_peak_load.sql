WITH s AS (
  SELECT t.*, r.station FROM (SELECT DISTINCT * FROM taps WHERE tapped_at IS NOT NULL) t
  JOIN (SELECT DISTINCT id_lecteur, station FROM readers WHERE station IS NOT NULL) r ON r.id_lecteur = trim(t.reader_id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')
), loads AS (
  SELECT a.station, epoch_us(a.tapped_at) AS us, (SELECT sum(b.validations) FROM s b WHERE b.station = a.station
    AND epoch_us(b.tapped_at) >= epoch_us(a.tapped_at) AND epoch_us(b.tapped_at) < epoch_us(a.tapped_at) + 900000000) AS validations
  FROM s a
)
SELECT DISTINCT ON (station) station, make_timestamp(us) AS peak_start, validations::BIGINT AS validations
FROM loads ORDER BY station, validations DESC, us
