SELECT circuit_id, circuit_ref, name, location, country, latitude, longitude, altitude, 'racing-feed' AS data_source, file_date FROM circuits_last
