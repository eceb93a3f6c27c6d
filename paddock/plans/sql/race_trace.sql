, spent AS (
    SELECT race_id, driver_id, lap, coalesce(CAST(milliseconds AS BIGINT),
           CASE WHEN regexp_full_match(time, '[0-9]+:[0-5][0-9][.][0-9]{3}')
                THEN CAST(split_part(time, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(time, ':', 2), '.', '') AS BIGINT) END) AS ms
    FROM lap_state
),
elapsed AS (
    SELECT a.race_id, a.driver_id, a.lap,
           CASE WHEN a.lap >= 1 AND count(b.ms) = a.lap THEN CAST(sum(b.ms) AS BIGINT) END AS elapsed_ms
    FROM spent a LEFT JOIN spent b ON b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.lap BETWEEN 1 AND a.lap
    GROUP BY a.race_id, a.driver_id, a.lap
)
SELECT a.race_id, a.driver_id, a.lap, a.elapsed_ms,
       CASE WHEN a.elapsed_ms IS NOT NULL THEN CAST(1 + count(b.elapsed_ms) AS INTEGER) END AS place,
       a.elapsed_ms - least(a.elapsed_ms, min(b.elapsed_ms)) AS gap_ms, a.elapsed_ms - max(b.elapsed_ms) AS interval_ms
FROM elapsed a LEFT JOIN elapsed b ON b.race_id = a.race_id AND b.lap = a.lap AND b.elapsed_ms < a.elapsed_ms
GROUP BY a.race_id, a.driver_id, a.lap, a.elapsed_ms
