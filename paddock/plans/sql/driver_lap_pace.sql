SELECT ra.race_year, l.driver_id, d.name AS driver_name, count(*) AS laps, count(l.milliseconds) AS timed_laps, avg(l.milliseconds) AS mean_ms, min(l.milliseconds) AS best_ms FROM lap_state l JOIN races_last ra ON ra.race_id = l.race_id JOIN drivers_last d ON d.driver_id = l.driver_id GROUP BY ra.race_year, l.driver_id, d.name
