SELECT vehicle_id, trip_id, CAST(timestamp - INTERVAL 4 HOUR AS DATE) AS service_date,
       first(route_id ORDER BY timestamp, id) AS label
FROM vehicles
WHERE year(timestamp) >= 1970 AND vehicle_id <> '' AND trip_id <> '' AND route_id <> ''
  AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
GROUP BY ALL
HAVING count(DISTINCT timestamp) >= 5
