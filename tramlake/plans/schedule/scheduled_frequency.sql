WITH timed AS (
    SELECT trip_id, stop_id,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
               split_part(departure_time, ':', 1)::INT * 3600
               + split_part(departure_time, ':', 2)::INT * 60
               + split_part(departure_time, ':', 3)::INT
           END AS seconds
    FROM stop_times
    WHERE stop_id IS NOT NULL
)
SELECT stop_id, service_id, seconds // 3600 AS service_hour,
       count(DISTINCT (trip_id, seconds)) AS departures,
       count(DISTINCT route_id) AS route_count,
       min(seconds) AS first_seconds,
       max(seconds) AS last_seconds
FROM timed
JOIN trips USING (trip_id)
WHERE seconds IS NOT NULL
GROUP BY ALL
