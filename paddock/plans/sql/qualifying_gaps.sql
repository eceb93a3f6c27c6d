, timed AS (
    SELECT race_id, qualify_id, n AS session,
           CAST(split_part(t, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(t, ':', 2), '.', '') AS BIGINT) AS ms
    FROM (SELECT race_id, qualify_id, unnest([1, 2, 3]) AS n, unnest([q1, q2, q3]) AS t FROM qual_state)
    WHERE regexp_full_match(t, '[0-9]+:[0-5][0-9][.][0-9]{3}')
),
reached AS (
    SELECT race_id, qualify_id, max(session) AS session, arg_max(ms, session) AS ms FROM timed GROUP BY race_id, qualify_id
),
quickest AS (SELECT race_id, session, min(ms) AS best FROM timed GROUP BY race_id, session)
SELECT q.race_id, q.qualify_id, q.driver_id, q.constructor_id, r.session, r.ms AS session_ms, r.ms - b.best AS gap_ms
FROM qual_state q LEFT JOIN reached r ON r.race_id = q.race_id AND r.qualify_id = q.qualify_id
LEFT JOIN quickest b ON b.race_id = r.race_id AND b.session = r.session
