, records AS (
    SELECT 'circuits' AS dimension, circuit_id AS id, file_date, MAP {'circuit_ref': circuit_ref, 'name': name, 'location': location,
           'country': country, 'latitude': latitude::VARCHAR, 'longitude': longitude::VARCHAR, 'altitude': altitude::VARCHAR} AS v
    FROM circuits_all
    UNION ALL SELECT 'races', race_id, file_date, MAP {'race_year': race_year::VARCHAR, 'round': round::VARCHAR,
           'circuit_id': circuit_id::VARCHAR, 'name': name, 'race_timestamp': race_timestamp::VARCHAR} FROM races_all
    UNION ALL SELECT 'constructors', constructor_id, file_date, MAP {'constructor_ref': constructor_ref, 'name': name,
           'nationality': nationality} FROM constructors_all
    UNION ALL SELECT 'drivers', driver_id, file_date, MAP {'driver_ref': driver_ref, 'number': number::VARCHAR, 'code': code,
           'name': name, 'dob': dob::VARCHAR, 'nationality': nationality} FROM drivers_all
),
calendar AS (
    SELECT dimension, file_date, row_number() OVER w AS place, lead(file_date) OVER w AS next_date
    FROM (SELECT DISTINCT dimension, file_date FROM records) WINDOW w AS (PARTITION BY dimension ORDER BY file_date)
),
once AS (SELECT DISTINCT * FROM records JOIN calendar USING (dimension, file_date)),
compared AS (
    SELECT a.*, b.id IS NOT NULL AS there_before,
           (SELECT max(c.place) FROM once c WHERE c.dimension = a.dimension AND c.id = a.id AND c.place < a.place) AS earlier
    FROM once a LEFT JOIN once b ON b.dimension = a.dimension AND b.id = a.id AND b.place = a.place - 1
),
changes AS (
    SELECT a.*, CASE WHEN a.earlier IS NOT NULL THEN coalesce(array_to_string(list_sort(list_filter(map_keys(a.v),
           lambda k: a.v[k] IS DISTINCT FROM b.v[k])), ','), '') END AS changed
    FROM compared a LEFT JOIN once b ON b.dimension = a.dimension AND b.id = a.id AND b.place = a.earlier
),
numbered AS (
    SELECT *, sum(CASE WHEN there_before AND changed = '' THEN 0 ELSE 1 END)
              OVER (PARTITION BY dimension, id ORDER BY place) AS version FROM changes
)
SELECT dimension, id, CAST(version AS INTEGER) AS version, min(file_date) AS valid_from,
       nullif(arg_max(coalesce(next_date, ''), place), '') AS valid_to, nullif(arg_min(coalesce(changed, '-'), place), '-') AS changed
FROM numbered GROUP BY dimension, id, version
