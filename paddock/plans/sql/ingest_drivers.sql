SELECT driver_id, driver_ref, number, code, name, dob, nationality, 'racing-feed' AS data_source, file_date FROM drivers_last
