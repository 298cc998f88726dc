WITH r AS (
  SELECT *, lpad(h_validation, 6, '0') AS t, try_strptime(id_jour::VARCHAR, '%Y%m%d') AS d FROM validation_history
  WHERE regexp_full_match(h_validation, '[0-9]{1,6}')
), p AS (
  SELECT *, t[1:2]::INTEGER AS hh, t[3:4]::INTEGER AS mm, t[5:6]::INTEGER AS ss FROM r WHERE d IS NOT NULL AND length(id_jour::VARCHAR) = 8
)
SELECT DISTINCT id_titre, id_lecteur, id_function, id_jour,
       (CASE WHEN hh >= 3 THEN 2 * hh - 5 ELSE 2 * hh + 43 END + CASE WHEN mm > 30 THEN 1 ELSE 0 END)::INTEGER AS id_tranche,
       t AS h_validation, (id_jour // 100)::INTEGER AS mois, nbre_validation
FROM p WHERE hh <= 23 AND mm <= 59 AND ss <= 59
