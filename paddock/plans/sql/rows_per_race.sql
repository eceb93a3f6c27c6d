SELECT result_race_id, count(*) AS row_count FROM race_results GROUP BY result_race_id ORDER BY result_race_id DESC
