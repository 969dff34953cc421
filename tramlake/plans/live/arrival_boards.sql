WITH reports AS (
    SELECT *, max(timestamp) OVER () AS newest FROM vehicles
),
live AS (
    SELECT * FROM reports
    WHERE vehicle_id <> ''
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC) = 1
        AND timestamp >= newest - INTERVAL 300 SECOND
),
calls AS (
    SELECT trip_id, stop_sequence, stop_id,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
               split_part(arrival_time, ':', 1)::INT * 3600
               + split_part(arrival_time, ':', 2)::INT * 60
               + split_part(arrival_time, ':', 3)::INT
           END AS seconds
    FROM stop_times
    WHERE stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND seconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY seconds, stop_id) = 1
),
placed AS (
    SELECT vehicle_id, route_id, v.trip_id, current_stop_sequence, newest, stop_sequence, c.stop_id,
           newest::DATE + to_days(shift::INT) + to_seconds(seconds % 86400) AS scheduled_at
    FROM live v JOIN calls c ON c.trip_id = 'SF:' || v.trip_id, range(-1, 2) AS days(shift)
    WHERE scheduled_at >= newest - INTERVAL 12 HOUR AND scheduled_at < newest + INTERVAL 12 HOUR
),
delays AS (
    SELECT vehicle_id,
           arg_max(floor(epoch(timestamp - scheduled_at)), (timestamp, id))::INT AS delay
    FROM reports r JOIN placed p USING (vehicle_id, trip_id)
    WHERE r.current_stop_sequence = p.stop_sequence AND current_status = 1
      AND timestamp >= r.newest - INTERVAL 3600 SECOND
    GROUP BY vehicle_id
),
coming AS (
    SELECT *, coalesce(delay, 0) AS delay_seconds,
           greatest(scheduled_at + to_seconds(delay_seconds), newest) AS expected_at
    FROM placed LEFT JOIN delays USING (vehicle_id)
    WHERE stop_sequence >= current_stop_sequence
)
SELECT stop_id,
       row_number() OVER (PARTITION BY stop_id ORDER BY expected_at, vehicle_id, stop_sequence)
           AS board_position,
       vehicle_id, route_id, trip_id, stop_sequence, scheduled_at, delay_seconds, expected_at
FROM coming
