WITH windowed AS (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5, 10]))
               AS window_start
    FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01' AND route_id <> ''
)
SELECT route_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, route_long_name,
       count(*) AS reports,
       count(DISTINCT vehicle_id) AS vehicle_count,
       avg(speed_mph) FILTER (WHERE speed_mph BETWEEN 0 AND 50) AS avg_speed
FROM windowed
LEFT JOIN routes USING (route_id)
GROUP BY ALL
