SELECT dataset, file_date, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows FROM (
    SELECT 'circuits' AS dataset, file_date, count(*) AS copies FROM circuits GROUP BY circuitId, circuitRef, name, location, country, lat, lng, alt, url, file_date
    UNION ALL SELECT 'races', file_date, count(*) FROM races GROUP BY raceId, year, round, circuitId, name, date, time, url, file_date
    UNION ALL SELECT 'constructors', file_date, count(*) FROM constructors GROUP BY constructorId, constructorRef, name, nationality, url, file_date
    UNION ALL SELECT 'drivers', file_date, count(*) FROM drivers GROUP BY driverId, driverRef, number, code, name, dob, nationality, url, file_date
    UNION ALL SELECT 'results', file_date, count(*) FROM results GROUP BY resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId, file_date
    UNION ALL SELECT 'pit_stops', file_date, count(*) FROM pit_stops GROUP BY raceId, driverId, stop, lap, time, duration, milliseconds, file_date
    UNION ALL SELECT 'lap_times', file_date, count(*) FROM lap_times GROUP BY raceId, driverId, lap, position, time, milliseconds, file_date
    UNION ALL SELECT 'qualifying', file_date, count(*) FROM qualifying GROUP BY qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3, file_date
) GROUP BY dataset, file_date
