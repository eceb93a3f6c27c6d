SELECT dd.d AS file_date, t.table_name,
  CASE t.table_name
    WHEN 'circuits' THEN (SELECT count(*) FROM circuits x WHERE x.file_date = dd.d)
    WHEN 'races' THEN (SELECT count(*) FROM races x WHERE x.file_date = dd.d)
    WHEN 'constructors' THEN (SELECT count(*) FROM constructors x WHERE x.file_date = dd.d)
    WHEN 'drivers' THEN (SELECT count(*) FROM drivers x WHERE x.file_date = dd.d)
    WHEN 'results' THEN (SELECT count(*) FROM (SELECT min(file_date) AS f FROM res_batch
                                               GROUP BY result_id, race_id) WHERE f <= dd.d)
    WHEN 'pit_stops' THEN (SELECT count(*) FROM (SELECT min(file_date) AS f FROM pit_rows
                                                 WHERE file_date NOT IN (SELECT file_date FROM pit_bad)
                                                 GROUP BY race_id, driver_id, stop) WHERE f <= dd.d)
    WHEN 'lap_times' THEN (SELECT count(*) FROM (SELECT min(file_date) AS f FROM lap_rows
                                                 WHERE file_date NOT IN (SELECT file_date FROM lap_bad)
                                                 GROUP BY race_id, driver_id, lap) WHERE f <= dd.d)
    WHEN 'qualifying' THEN (SELECT count(*) FROM (SELECT min(file_date) AS f FROM qual_rows
                                                  WHERE file_date NOT IN (SELECT file_date FROM qual_bad)
                                                  GROUP BY qualify_id, race_id) WHERE f <= dd.d)
    WHEN 'race_results' THEN (SELECT count(*) FROM (SELECT min(file_date) AS f FROM rr_rows
                                                    WHERE file_date NOT IN (SELECT file_date FROM rr_bad)
                                                    GROUP BY driver_name, result_race_id) WHERE f <= dd.d)
    WHEN 'calculated_race_results' THEN (SELECT count(*) FROM (SELECT min(file_date) AS f FROM scored
                                                               GROUP BY driver_id, race_id) WHERE f <= dd.d)
    WHEN 'driver_standings' THEN (SELECT count(*) FROM (
        SELECT DISTINCT race_year, driver_name, driver_nationality FROM (
            SELECT *, row_number() OVER (PARTITION BY driver_name, result_race_id ORDER BY file_date DESC) AS rn
            FROM rr_rows WHERE file_date NOT IN (SELECT file_date FROM rr_bad) AND file_date <= dd.d)
        WHERE rn = 1))
    WHEN 'constructor_standings' THEN (SELECT count(*) FROM (
        SELECT DISTINCT race_year, team FROM (
            SELECT *, row_number() OVER (PARTITION BY driver_name, result_race_id ORDER BY file_date DESC) AS rn
            FROM rr_rows WHERE file_date NOT IN (SELECT file_date FROM rr_bad) AND file_date <= dd.d)
        WHERE rn = 1))
  END AS row_count
FROM (SELECT DISTINCT file_date AS d FROM (
        SELECT file_date FROM circuits UNION SELECT file_date FROM races UNION SELECT file_date FROM constructors
        UNION SELECT file_date FROM drivers UNION SELECT file_date FROM results UNION SELECT file_date FROM pit_stops
        UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying)) dd
CROSS JOIN (VALUES ('circuits'), ('races'), ('constructors'), ('drivers'), ('results'), ('pit_stops'), ('lap_times'),
                   ('qualifying'), ('race_results'), ('driver_standings'), ('constructor_standings'),
                   ('calculated_race_results')) t(table_name)
