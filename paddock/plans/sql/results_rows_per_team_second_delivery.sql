SELECT constructorId, count(*) AS row_count FROM results WHERE file_date = (SELECT max(file_date) FROM (SELECT DISTINCT file_date FROM results ORDER BY file_date LIMIT 2)) GROUP BY constructorId
