WITH used AS (
    SELECT *, CAST(timestamp AS DATE) AS report_date, CAST(hour(timestamp) AS INT) AS report_hour
    FROM vehicles
    WHERE route_id <> '' AND timestamp >= TIMESTAMP '1970-01-01'
)
SELECT CASE WHEN report_hour IS NOT NULL THEN 'hour'
            WHEN report_date IS NOT NULL THEN 'day'
            WHEN route_id IS NOT NULL THEN 'route'
            ELSE 'total' END AS level,
       route_id, report_date, report_hour,
       count(*) AS reports,
       count(DISTINCT vehicle_id) AS vehicle_count,
       count(DISTINCT nullif(trip_id, '')) AS trip_count,
       avg(speed_mph) FILTER (WHERE speed_mph BETWEEN 0 AND 50) AS avg_speed
FROM used
GROUP BY ROLLUP (route_id, report_date, report_hour)
HAVING count(*) > 0
