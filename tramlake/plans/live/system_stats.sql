WITH snapshot AS (
    SELECT * FROM vehicles WHERE timestamp = (SELECT max(timestamp) FROM vehicles)
)
SELECT count(DISTINCT vehicle_id) AS total_vehicles, count(DISTINCT route_id) AS total_routes,
       avg(speed_mph) AS avg_speed, max(timestamp) AS last_update
FROM snapshot
