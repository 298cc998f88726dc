SELECT status, count(*)::BIGINT AS rows FROM (
  SELECT CASE
    WHEN id_jour IS NULL OR id_tranche IS NULL OR h_validation IS NULL OR mois IS NULL THEN 'missing'
    WHEN id_jour NOT BETWEEN 10000101 AND 99991231 OR TRY_CAST(strptime(CAST(id_jour AS VARCHAR), '%Y%m%d') AS DATE) IS NULL
         OR strftime(TRY_CAST(strptime(CAST(id_jour AS VARCHAR), '%Y%m%d') AS DATE), '%Y%m%d') <> CAST(id_jour AS VARCHAR) THEN 'bad_day'
    WHEN NOT regexp_full_match(h_validation, '[0-9]{6}') OR TRY_CAST(substr(h_validation, 1, 2) AS INTEGER) > 23 OR TRY_CAST(substr(h_validation, 3, 2) AS INTEGER) > 59 OR TRY_CAST(substr(h_validation, 5, 2) AS INTEGER) > 59 THEN 'bad_time'
    WHEN mois <> id_jour // 100 THEN 'month_mismatch'
    WHEN id_tranche <> (CASE WHEN TRY_CAST(substr(h_validation, 1, 2) AS INTEGER) >= 3 THEN 2 * TRY_CAST(substr(h_validation, 1, 2) AS INTEGER) - 5 ELSE 2 * TRY_CAST(substr(h_validation, 1, 2) AS INTEGER) + 43 END + CASE WHEN TRY_CAST(substr(h_validation, 3, 2) AS INTEGER) > 30 THEN 1 ELSE 0 END) THEN 'slot_mismatch'
    ELSE 'ok' END AS status
  FROM validation_history
) GROUP BY status
