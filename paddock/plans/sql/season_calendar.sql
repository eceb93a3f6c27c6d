SELECT r.race_id, c.name AS circuit_name, c.location, c.country, r.name, r.round FROM races_last r JOIN circuits_last c ON r.circuit_id = c.circuit_id WHERE r.race_year = 2019
