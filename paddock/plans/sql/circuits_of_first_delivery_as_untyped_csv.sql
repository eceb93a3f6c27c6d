SELECT 'circuitId' AS _c0, 'circuitRef' AS _c1, 'name' AS _c2, 'location' AS _c3, 'country' AS _c4, 'lat' AS _c5,
       'lng' AS _c6, 'alt' AS _c7, 'url' AS _c8
UNION ALL
SELECT CAST(circuitId AS VARCHAR), circuitRef, name, location, country, CAST(lat AS VARCHAR), CAST(lng AS VARCHAR),
       CAST(alt AS VARCHAR), url
FROM circuits WHERE file_date = (SELECT min(file_date) FROM circuits)
