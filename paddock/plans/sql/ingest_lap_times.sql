SELECT race_id, driver_id, lap, position, time, milliseconds, 'racing-feed' AS data_source, file_date FROM lap_state
