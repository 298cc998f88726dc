SELECT id_jour, id_tranche, count(*)::BIGINT AS rows, sum(nbre_validation)::BIGINT AS validations
FROM validation_history WHERE id_jour IS NOT NULL AND id_tranche IS NOT NULL GROUP BY 1, 2
