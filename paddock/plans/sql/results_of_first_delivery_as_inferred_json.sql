SELECT constructorId, driverId, fastestLap, fastestLapSpeed, fastestLapTime, grid, laps, milliseconds, number, CAST(points AS DOUBLE) AS points, position, positionOrder, positionText, raceId, rank, resultId, statusId, time FROM results WHERE file_date = (SELECT min(file_date) FROM results)
