SELECT ra.race_year, a.constructor_id, a.driver_id, b.driver_id AS teammate_id, any_value(te.name) AS team,
  any_value(d.name) AS driver_name, any_value(m.name) AS teammate_name, count(*) AS races,
  count(*) FILTER (WHERE a.position < b.position) AS ahead
FROM (SELECT * FROM res_state QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1) a
JOIN (SELECT * FROM res_state QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1) b
  ON b.race_id = a.race_id AND b.constructor_id = a.constructor_id AND b.driver_id <> a.driver_id
JOIN races_last ra ON ra.race_id = a.race_id
LEFT JOIN constructors_last te ON te.constructor_id = a.constructor_id
LEFT JOIN drivers_last d ON d.driver_id = a.driver_id
LEFT JOIN drivers_last m ON m.driver_id = b.driver_id
WHERE a.position IS NOT NULL AND b.position IS NOT NULL
GROUP BY ra.race_year, a.constructor_id, a.driver_id, b.driver_id
