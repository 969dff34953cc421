WITH runs AS (
    SELECT vehicle_id, trip_id, CAST(timestamp - INTERVAL 4 HOUR AS DATE) AS service_date,
           first(route_id ORDER BY timestamp, id) AS route_id,
           min(timestamp) AS started_at,
           max(timestamp) AS ended_at,
           (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 1000000 AS duration_seconds,
           count(DISTINCT timestamp) AS reports,
           list(current_stop_sequence) AS seen
    FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01' AND vehicle_id <> '' AND trip_id <> ''
    GROUP BY vehicle_id, trip_id, service_date
),
calls AS (
    SELECT trip_id, list_distinct(list(stop_sequence)) AS sequences FROM stop_times GROUP BY trip_id
)
SELECT r.* EXCLUDE (seen),
       coalesce(len(sequences), 0) AS scheduled_calls,
       coalesce(len(list_intersect(sequences, seen)), 0) AS seen_calls
FROM runs r
LEFT JOIN calls c ON c.trip_id = 'SF:' || r.trip_id
