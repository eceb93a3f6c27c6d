SELECT driver_name, sum(CAST(points AS DOUBLE)) AS total_points, count(DISTINCT race_name) AS number_of_races FROM race_results WHERE race_year = 2020 GROUP BY driver_name
