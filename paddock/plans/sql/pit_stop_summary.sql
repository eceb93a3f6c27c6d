SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms, max(milliseconds) AS longest_ms, max(lap) AS last_lap FROM pit_state GROUP BY race_id, driver_id
