WITH arrivals AS (
    SELECT *, CAST(timestamp - INTERVAL 4 HOUR AS DATE) AS service_date
    FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01' AND vehicle_id <> '' AND trip_id <> ''
      AND current_status = 1 AND current_stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, trip_id, service_date, current_stop_sequence
        ORDER BY timestamp, id) = 1
),
traversals AS (
    SELECT stop_id AS from_stop_id, lead(stop_id) OVER w AS to_stop_id,
           (epoch_us(lead(timestamp) OVER w) - epoch_us(timestamp)) / 1e6 AS seconds
    FROM arrivals
    WINDOW w AS (PARTITION BY vehicle_id, trip_id, service_date ORDER BY current_stop_sequence)
)
SELECT from_stop_id, to_stop_id,
       count(*) AS traversals,
       avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds
FROM traversals
WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL AND seconds > 0
GROUP BY ALL
