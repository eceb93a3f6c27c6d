SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins FROM driver_standings WHERE rank = 1 UNION ALL SELECT race_year, 'team' AS kind, team AS name, total_points, wins FROM constructor_standings WHERE rank = 1
