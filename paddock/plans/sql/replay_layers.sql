-- Processed and presentation layers after every delivery, over the raw tables.
-- Shared common table expressions; each query file adds its final SELECT.
res_clean AS (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
           number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
           time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
           fastestLapSpeed AS fastest_lap_speed, file_date
    FROM results
),
res_dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, race_id, driver_id
            ORDER BY result_id, constructor_id NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
                     position NULLS FIRST, position_text NULLS FIRST, position_order NULLS FIRST,
                     points NULLS FIRST, laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST,
                     fastest_lap NULLS FIRST, rank NULLS FIRST, fastest_lap_time NULLS FIRST,
                     fastest_lap_speed NULLS FIRST) AS rn
        FROM res_clean) WHERE rn = 1
),
res_batch AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, result_id, race_id
            ORDER BY driver_id DESC NULLS LAST, constructor_id DESC NULLS LAST, number DESC NULLS LAST,
                     grid DESC NULLS LAST, position DESC NULLS LAST, position_text DESC NULLS LAST,
                     position_order DESC NULLS LAST, points DESC NULLS LAST, laps DESC NULLS LAST,
                     time DESC NULLS LAST, milliseconds DESC NULLS LAST, fastest_lap DESC NULLS LAST,
                     rank DESC NULLS LAST, fastest_lap_time DESC NULLS LAST,
                     fastest_lap_speed DESC NULLS LAST) AS rn
        FROM res_dedup) WHERE rn = 1
),
res_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY result_id, race_id
            ORDER BY file_date DESC, driver_id DESC NULLS LAST, constructor_id DESC NULLS LAST,
                     number DESC NULLS LAST, grid DESC NULLS LAST, position DESC NULLS LAST,
                     position_text DESC NULLS LAST, position_order DESC NULLS LAST, points DESC NULLS LAST,
                     laps DESC NULLS LAST, time DESC NULLS LAST, milliseconds DESC NULLS LAST) AS rn
        FROM res_batch) WHERE rn = 1
),
pit_rows AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
    FROM pit_stops
),
pit_bad AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date FROM pit_rows GROUP BY file_date, race_id, driver_id, stop HAVING count(*) > 1)
),
pit_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, stop ORDER BY file_date DESC) AS rn
        FROM pit_rows WHERE file_date NOT IN (SELECT file_date FROM pit_bad)) WHERE rn = 1
),
lap_rows AS (
    SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
    FROM lap_times
),
lap_bad AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date FROM lap_rows GROUP BY file_date, race_id, driver_id, lap HAVING count(*) > 1)
),
lap_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY file_date DESC) AS rn
        FROM lap_rows WHERE file_date NOT IN (SELECT file_date FROM lap_bad)) WHERE rn = 1
),
qual_rows AS (
    SELECT DISTINCT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
           constructorId AS constructor_id, number, position, q1, q2, q3, file_date
    FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL
),
qual_bad AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date FROM qual_rows GROUP BY file_date, qualify_id, race_id HAVING count(*) > 1)
),
qual_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY qualify_id, race_id ORDER BY file_date DESC) AS rn
        FROM qual_rows WHERE file_date NOT IN (SELECT file_date FROM qual_bad)) WHERE rn = 1
),
circuits_all AS (
    SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
           lng AS longitude, alt AS altitude, file_date
    FROM circuits
),
races_all AS (
    SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
           try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp, file_date
    FROM races
),
constructors_all AS (
    SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
    FROM constructors
),
drivers_all AS (
    SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
           name.forename || ' ' || name.surname AS name, dob, nationality, file_date
    FROM drivers
),
circuits_last AS (SELECT * FROM circuits_all WHERE file_date = (SELECT max(file_date) FROM circuits)),
races_last AS (SELECT * FROM races_all WHERE file_date = (SELECT max(file_date) FROM races)),
constructors_last AS (SELECT * FROM constructors_all WHERE file_date = (SELECT max(file_date) FROM constructors)),
drivers_last AS (SELECT * FROM drivers_all WHERE file_date = (SELECT max(file_date) FROM drivers)),
rr_rows AS (
    SELECT ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date, ci.location AS circuit_location,
           dr.name AS driver_name, dr.number AS driver_number, dr.nationality AS driver_nationality,
           te.name AS team, r.grid, r.fastest_lap, r.time AS race_time, r.points, r.position,
           r.race_id AS result_race_id, r.file_date
    FROM res_batch r
    JOIN races_all ra ON ra.file_date = r.file_date AND ra.race_id = r.race_id
    JOIN circuits_all ci ON ci.file_date = r.file_date AND ci.circuit_id = ra.circuit_id
    JOIN drivers_all dr ON dr.file_date = r.file_date AND dr.driver_id = r.driver_id
    JOIN constructors_all te ON te.file_date = r.file_date AND te.constructor_id = r.constructor_id
    WHERE dr.name IS NOT NULL
),
rr_bad AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date FROM rr_rows GROUP BY file_date, driver_name, result_race_id HAVING count(*) > 1)
),
race_results AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY driver_name, result_race_id ORDER BY file_date DESC) AS rn
        FROM rr_rows WHERE file_date NOT IN (SELECT file_date FROM rr_bad)) WHERE rn = 1
),
driver_standings AS (
    SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER)
              AS rank
    FROM (SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
                 count(*) FILTER (WHERE position = 1) AS wins
          FROM race_results GROUP BY race_year, driver_name, driver_nationality)
),
constructor_standings AS (
    SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER)
              AS rank
    FROM (SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
                 count(*) FILTER (WHERE position = 1) AS wins
          FROM race_results GROUP BY race_year, team)
),
scored AS (
    SELECT r.file_date, ra.race_year, te.name AS team_name, r.driver_id, dr.name AS driver_name, r.race_id,
           r.position, CAST(trunc(r.points) AS INTEGER) AS points, 11 - r.position AS calculated_points
    FROM res_batch r
    JOIN drivers_all dr ON dr.file_date = r.file_date AND dr.driver_id = r.driver_id
    JOIN constructors_all te ON te.file_date = r.file_date AND te.constructor_id = r.constructor_id
    JOIN races_all ra ON ra.file_date = r.file_date AND ra.race_id = r.race_id
    WHERE r.position <= 10
),
calculated_race_results AS (
    SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
           l.calculated_points, l.n AS deliveries
    FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) AS rn FROM scored) f
    JOIN (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) AS rn,
                 count(*) OVER (PARTITION BY driver_id, race_id) AS n FROM scored) l
      ON f.driver_id = l.driver_id AND f.race_id = l.race_id
    WHERE f.rn = 1 AND l.rn = 1
),
dominance_drivers AS (
    SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
           CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points
    FROM calculated_race_results GROUP BY driver_name HAVING count(*) >= 50
),
dominance_teams AS (
    SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
           CAST(sum(calculated_points) AS DOUBLE) / count(*) AS avg_points
    FROM calculated_race_results GROUP BY team_name HAVING count(*) >= 100
)
