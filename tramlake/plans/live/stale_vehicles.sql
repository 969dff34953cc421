WITH newest AS (
    SELECT *, max(timestamp) OVER () AS last_update FROM vehicles
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC) = 1
)
SELECT vehicle_id, timestamp AS last_seen,
       (epoch_us(last_update) - epoch_us(timestamp)) // 1000000 AS lag_seconds,
       CASE WHEN lag_seconds <= 60 THEN 'lagging' ELSE 'silent' END AS state,
       route_id, trip_id, lat, lon
FROM newest
WHERE timestamp < last_update
