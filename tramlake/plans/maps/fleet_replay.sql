WITH offered AS (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTE, timestamp) + to_minutes(unnest([0, 5, 10])) AS frame_time
    FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01'
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
)
SELECT frame_time, vehicle_id, timestamp AS reported_at, route_id, lat, lon, bearing
FROM offered
WHERE timestamp <= frame_time AND timestamp > frame_time - INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY frame_time, vehicle_id ORDER BY timestamp DESC, id DESC) = 1
