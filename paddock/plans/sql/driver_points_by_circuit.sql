SELECT driver_name, circuit_location, count(DISTINCT result_race_id) AS races, sum(CAST(points AS DOUBLE)) AS total_points, count(*) FILTER (WHERE position = 1) AS wins FROM race_results GROUP BY driver_name, circuit_location
