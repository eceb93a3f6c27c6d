SELECT CAST(2020 AS INTEGER) AS race_year, count(DISTINCT race_name) AS race_count, count(DISTINCT driver_name) AS driver_count, sum(CAST(points AS DOUBLE)) AS total_points FROM race_results WHERE race_year = 2020
