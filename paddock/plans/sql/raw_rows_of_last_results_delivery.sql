SELECT t.table_name, count(x.file_date) AS row_count FROM (VALUES ('circuits'), ('races'), ('constructors'), ('drivers'), ('results'), ('pit_stops'), ('lap_times'), ('qualifying')) t(table_name) LEFT JOIN (
    SELECT 'circuits' AS table_name, file_date FROM circuits UNION ALL SELECT 'races', file_date FROM races
    UNION ALL SELECT 'constructors', file_date FROM constructors UNION ALL SELECT 'drivers', file_date FROM drivers
    UNION ALL SELECT 'results', file_date FROM results UNION ALL SELECT 'pit_stops', file_date FROM pit_stops
    UNION ALL SELECT 'lap_times', file_date FROM lap_times UNION ALL SELECT 'qualifying', file_date FROM qualifying
) x ON x.table_name = t.table_name AND x.file_date = (SELECT max(file_date) FROM results) GROUP BY t.table_name
