WITH arrivals AS (
    SELECT *, CAST(timestamp - INTERVAL 4 HOUR AS DATE) AS service_date
    FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01' AND vehicle_id <> '' AND trip_id <> ''
      AND current_status = 1 AND current_stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, trip_id, service_date, current_stop_sequence
        ORDER BY timestamp, id) = 1
),
timetable AS (
    SELECT trip_id, stop_sequence,
           min(CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
                   split_part(arrival_time, ':', 1)::INT * 3600
                   + split_part(arrival_time, ':', 2)::INT * 60
                   + split_part(arrival_time, ':', 3)::INT
               END) AS scheduled_seconds
    FROM stop_times
    GROUP BY trip_id, stop_sequence
),
delays AS (
    SELECT a.*, scheduled_seconds,
           CAST(((hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)
                  - scheduled_seconds + 43200) % 86400 + 86400) % 86400 - 43200 AS INT)
               AS delay_seconds
    FROM arrivals a
    LEFT JOIN timetable t
      ON t.trip_id = 'SF:' || a.trip_id AND t.stop_sequence = a.current_stop_sequence
)
SELECT route_id, service_date,
       count(*) AS arrivals,
       count(*) FILTER (WHERE delay_seconds < -60) AS early,
       count(*) FILTER (WHERE delay_seconds BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (WHERE delay_seconds > 300) AS late,
       on_time / count(*) AS on_time_share,
       quantile_cont(delay_seconds, 0.5) AS median_delay,
       quantile_cont(delay_seconds, 0.9) AS p90_delay
FROM delays
WHERE scheduled_seconds IS NOT NULL
GROUP BY route_id, service_date
