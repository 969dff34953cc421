SELECT timestamp, count(*) AS row_count, count(DISTINCT vehicle_id) AS total_vehicles,
       count(DISTINCT route_id) AS total_routes, avg(speed_mph) AS avg_speed
FROM vehicles
GROUP BY timestamp
