WITH newest AS (
    SELECT * FROM vehicles
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC) = 1
)
SELECT v.timestamp, v.vehicle_id, v.route_id, v.lat, v.lon, v.bearing, v.speed_mph, v.active,
       v.trip_id, v.occupancy, v.stop_id AS next_stop_id, s.name AS next_stop_name,
       s.lat AS next_stop_lat, s.lon AS next_stop_lon,
       r.route_short_name, r.route_long_name, r.route_color, r.route_type
FROM newest v
LEFT JOIN stops s ON s.stop_id = CAST(v.stop_id AS VARCHAR)
LEFT JOIN routes r ON r.route_id = v.route_id
