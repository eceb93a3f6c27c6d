SELECT * FROM (SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id, concat_ws(',', CASE WHEN ra.race_id IS NULL THEN 'race' END, CASE WHEN ci.circuit_id IS NULL THEN 'circuit' END, CASE WHEN d.driver_id IS NULL THEN 'driver' END, CASE WHEN te.constructor_id IS NULL THEN 'team' END) AS missing FROM res_state r LEFT JOIN races_last ra ON ra.race_id = r.race_id LEFT JOIN circuits_last ci ON ci.circuit_id = ra.circuit_id LEFT JOIN drivers_last d ON d.driver_id = r.driver_id LEFT JOIN constructors_last te ON te.constructor_id = r.constructor_id) WHERE missing <> ''
