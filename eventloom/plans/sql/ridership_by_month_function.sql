SELECT mois, id_function, count(*)::BIGINT AS rows, sum(nbre_validation)::BIGINT AS validations
FROM validation_history GROUP BY 1, 2
