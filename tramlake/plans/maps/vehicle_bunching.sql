WITH fixes AS (
    SELECT * FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01' AND vehicle_id <> '' AND route_id <> ''
      AND direction_id IS NOT NULL
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY id DESC) = 1
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM fixes o
        WHERE o.timestamp = f.timestamp AND o.route_id = f.route_id
          AND o.direction_id = f.direction_id AND o.vehicle_id <> f.vehicle_id
          AND 2 * 6371000 * asin(sqrt(least(1,
              pow(sin(radians(o.lat - f.lat) / 2), 2)
              + cos(radians(f.lat)) * cos(radians(o.lat))
                * pow(sin(radians(o.lon - f.lon) / 2), 2)))) <= 200
    ) AS bunched
    FROM fixes f
)
SELECT route_id, direction_id, date_trunc('hour', timestamp) AS hour_start,
       count(*) AS fixes,
       count(*) FILTER (WHERE bunched) AS bunched_fixes,
       count(DISTINCT vehicle_id) FILTER (WHERE bunched) AS bunched_vehicles
FROM judged
GROUP BY ALL
