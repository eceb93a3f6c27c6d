SELECT CAST(v - 1 AS BIGINT) AS version, b.file_date,
       CASE WHEN v = 1 THEN 'CREATE' ELSE 'MERGE' END AS operation,
       CAST(count(*) FILTER (WHERE b.file_date = f.first_date) AS BIGINT) AS rows_inserted,
       CAST(count(*) FILTER (WHERE b.file_date > f.first_date) AS BIGINT) AS rows_updated
FROM (SELECT DISTINCT file_date, result_id, race_id FROM res_batch) b
JOIN (SELECT result_id, race_id, min(file_date) AS first_date FROM res_batch GROUP BY result_id, race_id) f
  USING (result_id, race_id)
JOIN (SELECT file_date, row_number() OVER (ORDER BY file_date) AS v FROM (SELECT DISTINCT file_date FROM res_batch)) n
  USING (file_date)
GROUP BY v, b.file_date
