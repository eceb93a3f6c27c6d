SELECT ra.race_year, q.driver_id, count(*) AS races, avg(q.position - r.position) AS avg_gain, CAST(max(q.position - r.position) AS INTEGER) AS best_gain FROM qual_state q JOIN (SELECT race_id, driver_id, arg_min(position, result_id) AS position FROM res_state WHERE position IS NOT NULL GROUP BY race_id, driver_id) r ON r.race_id = q.race_id AND r.driver_id = q.driver_id JOIN races_last ra ON ra.race_id = q.race_id WHERE q.position IS NOT NULL GROUP BY ra.race_year, q.driver_id
