SELECT t.dataset, d.d AS file_date,
  CASE t.dataset
    WHEN 'circuits' THEN (SELECT count(*) FROM circuits WHERE file_date = d.d)
    WHEN 'races' THEN (SELECT count(*) FROM races WHERE file_date = d.d)
    WHEN 'constructors' THEN (SELECT count(*) FROM constructors WHERE file_date = d.d)
    WHEN 'drivers' THEN (SELECT count(*) FROM drivers WHERE file_date = d.d)
    WHEN 'results' THEN (SELECT count(*) FROM results WHERE file_date = d.d)
    WHEN 'pit_stops' THEN (SELECT count(*) FROM pit_stops WHERE file_date = d.d)
    WHEN 'lap_times' THEN (SELECT count(*) FROM lap_times WHERE file_date = d.d)
    WHEN 'qualifying' THEN (SELECT count(*) FROM qualifying WHERE file_date = d.d)
  END AS rows_read,
  CASE t.dataset
    WHEN 'circuits' THEN (SELECT count(*) FROM circuits WHERE file_date = d.d)
    WHEN 'races' THEN (SELECT count(*) FROM races WHERE file_date = d.d)
    WHEN 'constructors' THEN (SELECT count(*) FROM constructors WHERE file_date = d.d)
    WHEN 'drivers' THEN (SELECT count(*) FROM drivers WHERE file_date = d.d)
    WHEN 'results' THEN (SELECT count(*) FROM res_batch WHERE file_date = d.d)
    WHEN 'pit_stops' THEN (SELECT count(*) FROM pit_rows WHERE file_date = d.d
                           AND d.d NOT IN (SELECT file_date FROM pit_bad))
    WHEN 'lap_times' THEN (SELECT count(*) FROM lap_rows WHERE file_date = d.d
                           AND d.d NOT IN (SELECT file_date FROM lap_bad))
    WHEN 'qualifying' THEN (SELECT count(*) FROM qual_rows WHERE file_date = d.d
                            AND d.d NOT IN (SELECT file_date FROM qual_bad))
  END AS rows_written,
  CASE
    WHEN t.dataset = 'pit_stops' AND d.d IN (SELECT file_date FROM pit_bad) THEN 'Failed'
    WHEN t.dataset = 'lap_times' AND d.d IN (SELECT file_date FROM lap_bad) THEN 'Failed'
    WHEN t.dataset = 'qualifying' AND d.d IN (SELECT file_date FROM qual_bad) THEN 'Failed'
    ELSE 'Success'
  END AS status
FROM (SELECT max(file_date) AS d FROM (
        SELECT file_date FROM circuits UNION SELECT file_date FROM races UNION SELECT file_date FROM constructors
        UNION SELECT file_date FROM drivers UNION SELECT file_date FROM results UNION SELECT file_date FROM pit_stops
        UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying)) d
CROSS JOIN (VALUES ('circuits'), ('races'), ('constructors'), ('drivers'), ('results'), ('pit_stops'), ('lap_times'),
                   ('qualifying')) t(dataset)
