WITH checked AS (
    SELECT *,
           max(timestamp) OVER (PARTITION BY vehicle_id ORDER BY id
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               > timestamp + INTERVAL 300 SECOND AS is_late,
           EXISTS (SELECT 1 FROM stops s WHERE s.stop_id = v.stop_id::VARCHAR) AS has_stop,
           EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = 'SF:' || v.trip_id) AS has_trip,
           lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
               AS is_valid
    FROM vehicles v
)
SELECT CAST(timestamp AS DATE) AS report_date,
       count(*) AS row_count,
       count(*) - count(DISTINCT (
           vehicle_id, route_id, lat, lon, bearing, speed_mph, timestamp, active, trip_id,
           direction_id, current_stop_sequence, current_status, stop_id, occupancy
       )) AS repeated_rows,
       count(*) FILTER (WHERE is_late) AS late_rows,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS no_position,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT is_valid) AS bad_position,
       count(*) FILTER (WHERE stop_id IS NOT NULL AND NOT has_stop) AS unknown_stop,
       count(*) FILTER (WHERE trip_id <> '' AND NOT has_trip) AS unknown_trip
FROM checked
GROUP BY report_date
