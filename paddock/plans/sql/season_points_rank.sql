SELECT race_year, driver_name, total_points, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER) AS rank FROM (SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points FROM race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name)
