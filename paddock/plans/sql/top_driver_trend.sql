SELECT race_year, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points, CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points FROM calculated_race_results WHERE driver_name IN (SELECT driver_name FROM (SELECT driver_name, rank() OVER (ORDER BY avg_points DESC) AS r FROM dominance_drivers) WHERE r <= 10) GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC
