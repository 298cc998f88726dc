SELECT tap_id, CAST(strftime(make_timestamp(epoch_us(tapped_at)), '%Y%m%d') AS INTEGER) AS id_jour, strftime(make_timestamp(epoch_us(tapped_at)), '%H%M%S') AS h_validation,
       CAST(strftime(make_timestamp(epoch_us(tapped_at)), '%Y%m') AS INTEGER) AS mois FROM taps
