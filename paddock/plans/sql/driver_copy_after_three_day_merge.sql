SELECT driver_id AS driverId, dob, forename, surname, created_date AS createdDate, updated_date AS updatedDate FROM (
SELECT n.driverId AS driver_id, n.dob, upper(n.forename) AS forename, upper(n.surname) AS surname,
       CAST(CASE WHEN n.k <= 10 THEN dd.d1 WHEN n.k <= 15 THEN dd.d2 ELSE dd.d3 END AS DATE) AS created_date,
       CAST(CASE WHEN n.k <= 5 THEN dd.d3 WHEN n.k <= 10 THEN dd.d2 END AS DATE) AS updated_date
FROM (
    SELECT min(d) AS d1, min(d) FILTER (WHERE r = 2) AS d2, min(d) FILTER (WHERE r = 3) AS d3
    FROM (SELECT d, row_number() OVER (ORDER BY d) AS r FROM (SELECT DISTINCT file_date AS d FROM drivers))
) dd,
LATERAL (
    SELECT driverId, dob, name.forename AS forename, name.surname AS surname,
           row_number() OVER (ORDER BY driverId) AS k
    FROM drivers WHERE file_date = dd.d2
) n
WHERE n.k <= 20
)
