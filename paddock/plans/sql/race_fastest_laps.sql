SELECT l.race_id, l.driver_id, min(l.lap) AS lap, b.best_ms, arg_min(l.time, l.lap) AS time FROM lap_state l JOIN (SELECT race_id, min(milliseconds) AS best_ms FROM lap_state GROUP BY race_id) b ON b.race_id = l.race_id AND l.milliseconds = b.best_ms GROUP BY l.race_id, l.driver_id, b.best_ms
