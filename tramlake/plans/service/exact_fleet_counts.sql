SELECT route_id, CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
       count(DISTINCT nullif(vehicle_id, '')), count(DISTINCT nullif(trip_id, ''))
FROM (SELECT * FROM vehicles UNION ALL SELECT * FROM vehicle_archive)
WHERE route_id <> ''
GROUP BY route_id, ROLLUP (week_start)
