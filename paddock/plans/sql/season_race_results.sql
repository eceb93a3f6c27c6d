SELECT race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality, team, grid, fastest_lap, race_time, points, position, result_race_id, file_date FROM race_results WHERE race_year = 2020
