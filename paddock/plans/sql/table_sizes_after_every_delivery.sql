SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits_last
UNION ALL SELECT 'races', count(*) FROM races_last
UNION ALL SELECT 'constructors', count(*) FROM constructors_last
UNION ALL SELECT 'drivers', count(*) FROM drivers_last
UNION ALL SELECT 'results', count(*) FROM res_state
UNION ALL SELECT 'pit_stops', count(*) FROM pit_state
UNION ALL SELECT 'lap_times', count(*) FROM lap_state
UNION ALL SELECT 'qualifying', count(*) FROM qual_state
UNION ALL SELECT 'race_results', count(*) FROM race_results
UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings
UNION ALL SELECT 'constructor_standings', count(*) FROM constructor_standings
UNION ALL SELECT 'calculated_race_results', count(*) FROM calculated_race_results
