WITH fixes AS (
    SELECT * FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01' AND vehicle_id <> ''
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY id DESC) = 1
),
paired AS (
    SELECT *, lag(lat) OVER w AS last_lat, lag(lon) OVER w AS last_lon,
           (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS seconds
    FROM fixes
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY timestamp)
),
steps AS (
    SELECT *,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(lat - last_lat) / 2), 2)
               + cos(radians(last_lat)) * cos(radians(lat))
                 * pow(sin(radians(lon - last_lon) / 2), 2)))) AS metres,
           CASE WHEN seconds <= 300 THEN metres / seconds > 50 END AS is_jump
    FROM paired
)
SELECT vehicle_id, CAST(timestamp AS DATE) AS report_date,
       count(*) AS fixes,
       count(*) FILTER (WHERE is_jump) AS jumps,
       coalesce(sum(metres) FILTER (WHERE NOT is_jump), 0) AS distance_m,
       coalesce(sum(seconds) FILTER (WHERE NOT is_jump), 0) AS tracked_seconds
FROM steps
GROUP BY vehicle_id, report_date
