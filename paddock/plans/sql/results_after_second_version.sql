SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed, file_date FROM (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY result_id, race_id
            ORDER BY file_date DESC, driver_id DESC NULLS LAST, constructor_id DESC NULLS LAST, number DESC NULLS LAST,
                     grid DESC NULLS LAST, position DESC NULLS LAST, position_text DESC NULLS LAST,
                     position_order DESC NULLS LAST, points DESC NULLS LAST) AS rn
        FROM res_batch
        WHERE file_date <= (SELECT max(file_date) FROM (SELECT DISTINCT file_date FROM results ORDER BY file_date LIMIT 2)))
    WHERE rn = 1)
