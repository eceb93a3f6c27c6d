, totals AS (
    SELECT 'results' AS dataset, file_date, count(*) AS rows_read FROM results GROUP BY file_date
    UNION ALL SELECT 'pit_stops', file_date, count(*) FROM pit_stops GROUP BY file_date
    UNION ALL SELECT 'lap_times', file_date, count(*) FROM lap_times GROUP BY file_date
    UNION ALL SELECT 'qualifying', file_date, count(*) FROM qualifying GROUP BY file_date
),
different AS (
    SELECT 'results' AS dataset, file_date, count(*) AS n, 0 AS set_aside FROM (SELECT DISTINCT * FROM results) GROUP BY file_date
    UNION ALL SELECT 'pit_stops', file_date, count(*), 0 FROM pit_rows GROUP BY file_date
    UNION ALL SELECT 'lap_times', file_date, count(*), 0 FROM lap_rows GROUP BY file_date
    UNION ALL SELECT 'qualifying', file_date, count(*), count(*) FILTER (WHERE raceId IS NULL)
              FROM (SELECT DISTINCT * FROM qualifying) GROUP BY file_date
),
accepted AS (
    SELECT 'results' AS dataset, file_date, count(*) AS n FROM res_batch GROUP BY file_date
    UNION ALL SELECT 'pit_stops', file_date, count(*) FROM pit_rows WHERE file_date NOT IN (SELECT file_date FROM pit_bad) GROUP BY file_date
    UNION ALL SELECT 'lap_times', file_date, count(*) FROM lap_rows WHERE file_date NOT IN (SELECT file_date FROM lap_bad) GROUP BY file_date
    UNION ALL SELECT 'qualifying', file_date, count(*) FROM qual_rows WHERE file_date NOT IN (SELECT file_date FROM qual_bad) GROUP BY file_date
)
SELECT dataset, file_date, rows_read, rows_read - d.n AS repeated, set_aside,
       CASE WHEN dataset = 'results' THEN d.n - coalesce(a.n, 0) ELSE 0 END AS displaced,
       CASE WHEN dataset = 'results' THEN 0 ELSE d.n - set_aside - coalesce(a.n, 0) END AS rejected, coalesce(a.n, 0) AS stored
FROM totals JOIN different d USING (dataset, file_date) LEFT JOIN accepted a USING (dataset, file_date)
