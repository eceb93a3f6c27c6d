SELECT race_id, driver_id, stop, lap, time, duration, milliseconds, 'racing-feed' AS data_source, file_date FROM pit_state
