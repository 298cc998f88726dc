SELECT DISTINCT ON (tap_id) tap_id, make_timestamp(epoch_us(tapped_at)) AS tapped_at, make_timestamp(epoch_us(received_at)) AS received_at,
       nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS reader_id, ticket_type, upper(trim(function_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS function_code, validations
FROM taps
WHERE tapped_at IS NOT NULL AND nullif(trim(reader_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') IS NOT NULL AND ticket_type BETWEEN 1 AND 29
  AND upper(trim(function_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('F1', 'F2', 'F3', 'F4', 'F5', 'F6')
