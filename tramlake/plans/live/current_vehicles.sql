WITH snapshot AS (
    SELECT * FROM vehicles WHERE timestamp = (SELECT max(timestamp) FROM vehicles)
)
SELECT v.timestamp, v.vehicle_id, v.route_id, v.lat, v.lon, v.bearing, v.speed_mph, v.active,
       v.trip_id, v.occupancy, v.stop_id AS next_stop_id, s.name AS next_stop_name,
       r.route_short_name, r.route_long_name, r.route_color, r.route_type
FROM snapshot v
LEFT JOIN stops s ON s.stop_id = CAST(v.stop_id AS VARCHAR)
LEFT JOIN routes r ON r.route_short_name = v.route_id
