SELECT race_id, race_year, round, circuit_id, name, race_timestamp, file_date FROM races_last WHERE round = 1 AND circuit_id = 3
