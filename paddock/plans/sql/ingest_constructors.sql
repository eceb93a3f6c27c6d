SELECT constructor_id, constructor_ref, name, nationality, 'racing-feed' AS data_source, file_date FROM constructors_last
