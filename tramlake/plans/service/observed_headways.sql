WITH arrivals AS (
    SELECT *, CAST(timestamp - INTERVAL 4 HOUR AS DATE) AS service_date
    FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01' AND vehicle_id <> '' AND trip_id <> ''
      AND current_status = 1 AND current_stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, trip_id, service_date, current_stop_sequence
        ORDER BY timestamp, id) = 1
),
gaps AS (
    SELECT *,
           (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (
               PARTITION BY route_id, direction_id, stop_id, service_date ORDER BY timestamp
           ))) / 1e6 AS gap
    FROM arrivals
    WHERE route_id <> '' AND stop_id IS NOT NULL
)
SELECT route_id, direction_id, stop_id, service_date,
       count(*) AS headways,
       avg(gap) AS mean_headway,
       max(gap) AS max_headway,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait
FROM gaps
WHERE gap <= 3600
GROUP BY ALL
