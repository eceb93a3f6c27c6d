SELECT ra.race_year, te.name AS team, count(*) AS stops, median(p.milliseconds) AS median_ms, min(p.milliseconds) AS fastest_ms FROM pit_state p JOIN (SELECT race_id, driver_id, arg_min(constructor_id, result_id) AS constructor_id FROM res_state GROUP BY race_id, driver_id) r ON r.race_id = p.race_id AND r.driver_id = p.driver_id JOIN races_last ra ON ra.race_id = p.race_id JOIN constructors_last te ON te.constructor_id = r.constructor_id WHERE p.milliseconds IS NOT NULL GROUP BY ra.race_year, te.name
