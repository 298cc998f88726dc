SELECT tap_id, make_timestamp(epoch_us(tapped_at)) AS tapped_at, ((CASE WHEN ((((epoch_us(tapped_at) % 86400000000) + 86400000000) % 86400000000) // 3600000000) >= 3 THEN 2 * ((((epoch_us(tapped_at) % 86400000000) + 86400000000) % 86400000000) // 3600000000) - 5 ELSE 2 * ((((epoch_us(tapped_at) % 86400000000) + 86400000000) % 86400000000) // 3600000000) + 43 END + CASE WHEN ((((epoch_us(tapped_at) % 3600000000) + 3600000000) % 3600000000) // 60000000) > 30 THEN 1 ELSE 0 END))::INTEGER AS slot FROM taps
