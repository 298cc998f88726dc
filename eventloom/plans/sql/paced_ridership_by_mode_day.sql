SELECT id_date,
       CASE lower(trim(id_type_transport, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
         WHEN 'bus' THEN 'Bus' WHEN 'metro' THEN 'Metro' WHEN 'rer' THEN 'RER' WHEN 'tram' THEN 'Tram'
         WHEN 'bateau' THEN 'Bateau' WHEN 'bus_nuit' THEN 'Bus_Nuit' END AS mode,
       count(*)::BIGINT AS rows, sum(nbr_validation)::BIGINT AS validations
FROM validations GROUP BY 1, 2
