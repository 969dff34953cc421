WITH arrivals AS (
    SELECT *, (vehicle_id, trip_id, CAST(timestamp - INTERVAL 4 HOUR AS DATE)) AS run
    FROM vehicles
    WHERE year(timestamp) >= 1970 AND vehicle_id <> '' AND trip_id <> ''
      AND current_status = 1 AND current_stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run, current_stop_sequence ORDER BY timestamp, id) = 1
)
SELECT id, timestamp, lead(current_stop_sequence) OVER w AS to_sequence,
       (epoch_us(lead(timestamp) OVER w) - epoch_us(timestamp)) // 1000000 AS seconds,
       lead(timestamp) OVER w AS ends, lead(occupancy) OVER w AS load
FROM arrivals
WINDOW w AS (PARTITION BY run ORDER BY current_stop_sequence)
QUALIFY ends > timestamp
