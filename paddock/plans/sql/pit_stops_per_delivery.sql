SELECT file_date, count(*) AS stops, count(DISTINCT (raceId, driverId)) AS cars, CAST(sum(milliseconds) AS BIGINT) AS total_ms FROM pit_stops GROUP BY file_date
