SELECT race_id, race_year, round, circuit_id, name, race_timestamp, 'racing-feed' AS data_source, file_date FROM races_last
