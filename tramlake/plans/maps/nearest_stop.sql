WITH placed AS (
    SELECT * FROM vehicles
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
placed_stops AS (
    SELECT * FROM stops
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
nearest AS (
    SELECT v.id, v.timestamp, s.stop_id AS nearest_stop_id,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(s.lat - v.lat) / 2), 2)
               + cos(radians(v.lat)) * cos(radians(s.lat))
                 * pow(sin(radians(s.lon - v.lon) / 2), 2)))) AS distance_m
    FROM placed v
    JOIN placed_stops s ON s.lat BETWEEN v.lat - 0.0014 AND v.lat + 0.0014
    WHERE distance_m <= 150
    QUALIFY row_number() OVER (PARTITION BY v.id, v.timestamp ORDER BY distance_m, s.stop_id) = 1
)
SELECT id, timestamp, nearest_stop_id, distance_m,
       nearest_stop_id = CAST(stop_id AS VARCHAR) AS agrees
FROM placed
LEFT JOIN nearest USING (id, timestamp)
