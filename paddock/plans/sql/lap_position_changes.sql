SELECT a.race_id, a.driver_id, CAST(coalesce(sum(CASE WHEN p.position - a.position > 0 THEN p.position - a.position END), 0) AS BIGINT) AS gained, CAST(coalesce(sum(CASE WHEN p.position - a.position < 0 THEN a.position - p.position END), 0) AS BIGINT) AS lost, count(*) FILTER (WHERE a.position = 1) AS laps_led FROM lap_state a LEFT JOIN lap_state p ON p.race_id = a.race_id AND p.driver_id = a.driver_id AND p.lap = a.lap - 1 GROUP BY a.race_id, a.driver_id
