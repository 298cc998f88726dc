SELECT id_titretransport, id_lecteurcarte, id_type_transport, id_date, id_tranchehoraire, h_validation,
       nbr_validation, count(*)::BIGINT AS copies
FROM validations GROUP BY ALL HAVING count(*) > 1
