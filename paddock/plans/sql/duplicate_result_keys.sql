SELECT race_id, driver_id, count(*) AS n FROM res_state GROUP BY race_id, driver_id HAVING count(*) > 1 ORDER BY race_id ASC, driver_id DESC
