SELECT vehicle_id, trip_id, CAST(timestamp - INTERVAL 4 HOUR AS DATE) AS service_date,
       current_stop_sequence AS stop_sequence, v.stop_id, s.name AS stop_name,
       min(timestamp) AS arrived_at,
       max(timestamp) AS last_seen,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 1000000 AS dwell_seconds
FROM vehicles v
LEFT JOIN stops s ON s.stop_id = CAST(v.stop_id AS VARCHAR)
WHERE timestamp >= TIMESTAMP '1970-01-01' AND current_status = 1 AND vehicle_id <> ''
  AND trip_id <> '' AND current_stop_sequence IS NOT NULL AND v.stop_id IS NOT NULL
GROUP BY ALL
