SELECT qualify_id, race_id, driver_id, constructor_id, number, position, q1, q2, q3, 'racing-feed' AS data_source, file_date FROM qual_state
