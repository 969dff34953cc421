WITH kept AS (
    SELECT * FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01'
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY id DESC) = 1
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp)
           - row_number() OVER (PARTITION BY vehicle_id, route_id ORDER BY timestamp) AS island
    FROM kept
)
SELECT vehicle_id,
       min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY vehicle_id ORDER BY min(timestamp)) AS valid_to,
       max(timestamp) AS last_seen,
       route_id,
       count(*) AS reports
FROM islands
GROUP BY vehicle_id, route_id, island
